-- Every account version with the interval it was current in.
WITH valid AS (
  SELECT DISTINCT * FROM acct_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM valid) WHERE rn = 1),
events AS (
  SELECT id, account_number, balance, customer_id, NULL::TIMESTAMP AS cdc_timestamp,
         'SNAPSHOT' AS cdc_operation, src_file, row_in_file, 0 AS kind FROM acct_snapshot
  UNION ALL
  SELECT id, account_number, balance, customer_id, cdc_timestamp, cdc_operation, src_file,
         row_in_file, 1 FROM valid),
nexted AS (
  SELECT *, lead(cdc_timestamp) OVER (PARTITION BY id
    ORDER BY kind, cdc_timestamp, src_file, row_in_file) AS valid_to FROM events)
SELECT id, CAST(row_number() OVER (PARTITION BY id
         ORDER BY kind, cdc_timestamp, src_file, row_in_file) AS INTEGER) AS seq,
       cdc_timestamp AS valid_from, valid_to, account_number, balance, customer_id,
       valid_to IS NULL AS is_current
FROM nexted WHERE cdc_operation <> 'DELETE'
