-- Deposits, withdrawals and net flow per account over the current transactions.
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
  UNION ALL SELECT id, account_number, date, type, amount, description FROM latest WHERE cdc_operation <> 'DELETE'),
f AS (
  SELECT account_number,
    coalesce(sum(CASE WHEN lower(trim(type)) = 'deposit' THEN amount END), 0.0) AS deposits,
    coalesce(sum(CASE WHEN lower(trim(type)) = 'withdrawal' THEN amount END), 0.0) AS withdrawals,
    count(*) AS txns
  FROM txns WHERE account_number IS NOT NULL GROUP BY account_number)
SELECT account_number, deposits, withdrawals, deposits - withdrawals AS net, txns FROM f
