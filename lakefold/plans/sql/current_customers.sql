-- Current customers: last valid change per id by change time applied to the snapshot.
WITH valid AS (
  SELECT DISTINCT * FROM cust_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM valid) WHERE rn = 1)
SELECT id, name, address, phone, email, registration_datetime FROM cust_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
UNION ALL
SELECT id, name, address, phone, email, registration_datetime FROM latest WHERE cdc_operation <> 'DELETE'
