-- Change rows of the three logs that cannot be applied, with the reason.
WITH allc AS (SELECT 'customers' AS source_table, * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM cust_changes)
  UNION ALL SELECT 'bank_accounts', * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM acct_changes)
  UNION ALL SELECT 'transactions', * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM txn_changes)), d AS (SELECT DISTINCT * FROM allc)
SELECT source_table, src_file, row_in_file, id, cdc_operation,
       CASE WHEN id IS NULL THEN 'null_key' WHEN cdc_timestamp IS NULL THEN 'null_timestamp'
            ELSE 'bad_operation' END AS reason
FROM d
WHERE id IS NULL OR cdc_timestamp IS NULL OR cdc_operation IS NULL
   OR cdc_operation NOT IN ('INSERT', 'UPDATE', 'DELETE')
