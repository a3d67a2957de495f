-- The last row of every customer and account number held together, deletions left out.
WITH held AS (
  SELECT customer_id, account_number, id, balance, 'I' AS op, 0 AS step, src_file, row_in_file
  FROM acct_snapshot
  UNION ALL
  SELECT customer_id, account_number, id, balance, op, 1, src_file, row_in_file
  FROM acct_changes WHERE op IN ('I', 'U', 'D') ),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, account_number
    ORDER BY step DESC, src_file DESC, row_in_file DESC) AS rn
  FROM held WHERE customer_id IS NOT NULL AND account_number IS NOT NULL )
SELECT customer_id, account_number, id, balance, op FROM ranked WHERE rn = 1 AND op <> 'D'
