-- Snapshot transactions plus every change row with op exactly I, each landed row once.
WITH appended AS (
  SELECT 'I' AS op, id, account_number, date, type, amount, description,
         NULL::TIMESTAMP AS cdc_timestamp, NULL::VARCHAR AS cdc_operation, dms_timestamp,
         src_file, row_in_file FROM txn_snapshot
  UNION ALL
  SELECT DISTINCT op, id, account_number, date, type, amount, description, cdc_timestamp,
         cdc_operation, dms_timestamp, src_file, row_in_file
  FROM txn_changes WHERE op = 'I')
SELECT * FROM appended
