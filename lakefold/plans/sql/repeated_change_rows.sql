-- Change rows landed more than once, per log.
WITH allc AS (SELECT 'customers' AS source_table, * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM cust_changes)
  UNION ALL SELECT 'bank_accounts', * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM acct_changes)
  UNION ALL SELECT 'transactions', * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM txn_changes))
SELECT source_table, src_file, row_in_file, count(*) AS copies FROM allc
GROUP BY source_table, src_file, row_in_file HAVING count(*) > 1
