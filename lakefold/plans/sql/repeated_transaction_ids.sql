-- Ids occurring more than once in the append-only transactions.
WITH appended AS (
  SELECT 'I' AS op, id, account_number, date, type, amount, description,
         NULL::TIMESTAMP AS cdc_timestamp, NULL::VARCHAR AS cdc_operation, dms_timestamp,
         src_file, row_in_file FROM txn_snapshot
  UNION ALL
  SELECT DISTINCT op, id, account_number, date, type, amount, description, cdc_timestamp,
         cdc_operation, dms_timestamp, src_file, row_in_file
  FROM txn_changes WHERE op = 'I')
SELECT id, count(*) AS rows FROM appended WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
