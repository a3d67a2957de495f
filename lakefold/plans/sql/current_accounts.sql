-- Current accounts: the last valid change per id by (cdc_timestamp, src_file,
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
WHERE cdc_operation <> 'DELETE'
