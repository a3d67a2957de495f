-- Accounts after a full load and the change files pending after the saved cursor.
WITH valid AS (
  SELECT DISTINCT * FROM acct_changes WHERE id IS NOT NULL AND op IN ('I', 'U', 'D') 
    AND src_file IN (SELECT f.key FROM sync_control c JOIN landed_files f
      ON starts_with(f.key, c.prefix || '/2')
      AND f.key > CASE WHEN starts_with(c.last_incremental_file, c.bucket || '/')
                       THEN substr(c.last_incremental_file, length(c.bucket) + 2)
                       ELSE c.last_incremental_file END
      WHERE c.prefix = 'public/bank_accounts')),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY src_file DESC, row_in_file DESC) AS rn FROM valid) WHERE rn = 1)
SELECT id, account_number, balance, customer_id, 'I' AS op FROM acct_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
UNION ALL
SELECT id, account_number, balance, customer_id, op FROM latest WHERE op <> 'D'
