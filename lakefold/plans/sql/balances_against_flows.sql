-- Balance of each current account against the net flow of its current transactions.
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
accounts AS (
-- row_in_file) applied to the snapshot; deletes remove, anything else upserts.
WITH valid AS (
  SELECT DISTINCT * FROM acct_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
  FROM valid),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT id, account_number, balance, customer_id FROM acct_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
UNION ALL
SELECT id, account_number, balance, customer_id FROM latest
WHERE cdc_operation <> 'DELETE'),
flows AS (
  SELECT account_number, sum(signed) AS flow, count(*) FILTER (signed IS NULL) AS unknown
  FROM (SELECT account_number, CASE lower(trim(type)) WHEN 'deposit' THEN try_cast(round(try_cast(CAST(amount AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(15, 2))
    WHEN 'withdrawal' THEN -try_cast(round(try_cast(CAST(amount AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(15, 2)) END AS signed FROM txns)
  WHERE account_number IS NOT NULL GROUP BY account_number),
compared AS (
  SELECT id, account_number, try_cast(round(try_cast(CAST(balance AS VARCHAR) AS DECIMAL(38, 15)), 2) AS DECIMAL(15, 2)) AS balance, coalesce(flow, 0) AS net_flow,
    coalesce(unknown, 0) AS uncounted
  FROM accounts LEFT JOIN flows USING (account_number))
SELECT *, balance - net_flow AS difference, coalesce(balance - net_flow = 0, false) AS agrees FROM compared
