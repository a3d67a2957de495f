-- The ten most-changed ids per log, ties to the smaller id.
WITH allc AS (SELECT 'customers' AS source_table, * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM cust_changes)
  UNION ALL SELECT 'bank_accounts', * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM acct_changes)
  UNION ALL SELECT 'transactions', * FROM (SELECT id, cdc_timestamp, cdc_operation, dms_timestamp, src_file, row_in_file FROM txn_changes)), d AS (SELECT DISTINCT * FROM allc WHERE id IS NOT NULL),
counts AS (SELECT source_table, id, count(*) AS changes FROM d GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_table
                                        ORDER BY changes DESC, id) AS rank FROM counts)
SELECT source_table, CAST(rank AS INTEGER) AS rank, id, changes FROM ranked WHERE rank <= 10
