-- Transaction count and amount per day and type over the current transactions.
WITH txns AS (
  WITH valid AS (
  SELECT DISTINCT * FROM txn_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM valid) WHERE rn = 1)
  SELECT id, account_number, date, type, amount, description FROM txn_snapshot s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
  UNION ALL SELECT id, account_number, date, type, amount, description FROM latest WHERE cdc_operation <> 'DELETE')
SELECT CAST(date AS DATE) AS day, type, count(*) AS txns, sum(amount) AS amount
FROM txns GROUP BY ALL
