-- Accounts after applying the change log in landing order.
WITH valid AS (
  SELECT DISTINCT * FROM acct_changes WHERE id IS NOT NULL AND op IN ('I', 'U', 'D') ),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY src_file DESC, row_in_file DESC) AS rn FROM valid) WHERE rn = 1)
SELECT id, account_number, balance, customer_id, 'I' AS op FROM acct_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
UNION ALL
SELECT id, account_number, balance, customer_id, op FROM latest WHERE op <> 'D'
