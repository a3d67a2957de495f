-- Deleted accounts with their last values before the delete.
WITH valid AS (
  SELECT DISTINCT * FROM acct_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM valid) WHERE rn = 1),
events AS (
  SELECT id, account_number, balance, customer_id, NULL::TIMESTAMP AS cdc_timestamp,
         'SNAPSHOT' AS cdc_operation, src_file, row_in_file, 0 AS kind FROM acct_snapshot
  UNION ALL
  SELECT id, account_number, balance, customer_id, cdc_timestamp, cdc_operation, src_file,
         row_in_file, 1 FROM valid),
last_version AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY kind DESC, cdc_timestamp DESC NULLS LAST, src_file DESC, row_in_file DESC) AS rn
    FROM events WHERE cdc_operation <> 'DELETE') WHERE rn = 1)
SELECT w.id, w.cdc_timestamp AS deleted_at, v.account_number, v.balance, v.customer_id
FROM latest w JOIN last_version v ON v.id = w.id
WHERE w.cdc_operation = 'DELETE'
