-- Net account changes between 2024-03-10 and 2024-03-20.
WITH v1 AS (
  SELECT DISTINCT * FROM acct_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    AND cdc_timestamp <= TIMESTAMP '2024-03-10 00:00:00'),
l1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM v1) WHERE rn = 1),
v2 AS (
  SELECT DISTINCT * FROM acct_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    AND cdc_timestamp <= TIMESTAMP '2024-03-20 00:00:00'),
l2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM v2) WHERE rn = 1),
old AS (
SELECT id, account_number, balance, customer_id FROM acct_snapshot s WHERE NOT EXISTS (SELECT 1 FROM l1 l WHERE l.id = s.id)
UNION ALL SELECT id, account_number, balance, customer_id FROM l1 WHERE cdc_operation <> 'DELETE'),
new AS (
SELECT id, account_number, balance, customer_id FROM acct_snapshot s WHERE NOT EXISTS (SELECT 1 FROM l2 l WHERE l.id = s.id)
UNION ALL SELECT id, account_number, balance, customer_id FROM l2 WHERE cdc_operation <> 'DELETE')
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS cdc_operation,
       n.account_number, n.balance, n.customer_id
FROM old o FULL OUTER JOIN new n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.account_number IS DISTINCT FROM n.account_number
   OR o.balance IS DISTINCT FROM n.balance OR o.customer_id IS DISTINCT FROM n.customer_id
