-- Monthly account statements: current transactions in order with the balance after each.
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
SELECT id, account_number, date, type, amount, description FROM txn_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
UNION ALL
SELECT id, account_number, date, type, amount, description FROM latest WHERE cdc_operation <> 'DELETE'),
lines AS (
  SELECT account_number, CAST(date_trunc('month', date) AS DATE) AS month, id, date,
    coalesce(CASE lower(trim(type)) WHEN 'deposit' THEN try_cast(round(try_cast(CAST(amount AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(15, 2))
    WHEN 'withdrawal' THEN -try_cast(round(try_cast(CAST(amount AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(15, 2)) END, 0) AS signed_amount
  FROM txns WHERE account_number IS NOT NULL AND date IS NOT NULL)
SELECT account_number, month,
  row_number() OVER (PARTITION BY account_number, month ORDER BY date, id) AS line, id, date, signed_amount,
  sum(signed_amount) OVER (PARTITION BY account_number ORDER BY date, id) AS balance_after
FROM lines
