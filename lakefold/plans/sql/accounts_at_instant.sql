-- Accounts as they stood at 2024-03-15 12:00:00.
WITH valid AS (
  SELECT DISTINCT * FROM acct_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    AND cdc_timestamp <= TIMESTAMP '2024-03-15 12:00:00'),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM valid) WHERE rn = 1),
cur AS (
SELECT id, account_number, balance, customer_id FROM acct_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
UNION ALL
SELECT id, account_number, balance, customer_id FROM latest WHERE cdc_operation <> 'DELETE')
SELECT * FROM cur
