-- The twenty lowest ids of the compacted account batch.
WITH valid AS (
  SELECT DISTINCT * FROM acct_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM valid) WHERE rn = 1)
SELECT id, cdc_operation, balance, cdc_timestamp FROM latest ORDER BY id LIMIT 20
