-- Per table: keys a change-time merge inserts, replaces, deletes or ignores,
-- and change rows set aside as invalid.
WITH logs AS (
  SELECT 'customers' AS source_table, id, cdc_timestamp, cdc_operation, src_file, row_in_file
  FROM cust_changes
  UNION ALL SELECT 'bank_accounts', id, cdc_timestamp, cdc_operation, src_file, row_in_file
  FROM acct_changes
  UNION ALL SELECT 'transactions', id, cdc_timestamp, cdc_operation, src_file, row_in_file
  FROM txn_changes),
snap AS (
  SELECT 'customers' AS source_table, id FROM cust_snapshot
  UNION ALL SELECT 'bank_accounts', id FROM acct_snapshot
  UNION ALL SELECT 'transactions', id FROM txn_snapshot),
d AS (SELECT DISTINCT * FROM logs),
valid AS (SELECT * FROM d WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
            AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_table, id
    ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn FROM valid)
  WHERE rn = 1),
classified AS (
  SELECT w.source_table,
    CASE WHEN w.cdc_operation = 'DELETE' AND s.id IS NOT NULL THEN 'deleted'
         WHEN w.cdc_operation = 'DELETE' THEN 'ignored_delete'
         WHEN s.id IS NOT NULL THEN 'replaced' ELSE 'inserted' END AS outcome
  FROM winners w LEFT JOIN snap s ON s.source_table = w.source_table AND s.id = w.id)
SELECT source_table, outcome, count(*) AS rows FROM classified GROUP BY ALL
UNION ALL
SELECT t.source_table, 'quarantined', count(d.id IS NULL OR d.cdc_timestamp IS NULL
    OR d.cdc_operation IS NULL OR d.cdc_operation NOT IN ('INSERT', 'UPDATE', 'DELETE')
    OR NULL)
FROM (SELECT DISTINCT source_table FROM snap) t LEFT JOIN d ON d.source_table = t.source_table
GROUP BY t.source_table
