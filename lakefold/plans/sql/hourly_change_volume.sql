-- Change rows per table, commit hour and operation, each landed row once.
WITH allc AS (SELECT 'customers' AS source_table, * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM cust_changes)
  UNION ALL SELECT 'bank_accounts', * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM acct_changes)
  UNION ALL SELECT 'transactions', * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM txn_changes)), d AS (SELECT DISTINCT * FROM allc)
SELECT source_table, date_trunc('hour', cdc_timestamp) AS hour, cdc_operation,
       count(*) AS changes
FROM d GROUP BY ALL
