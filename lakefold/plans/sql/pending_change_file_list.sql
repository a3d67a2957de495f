-- Change files landed after each control record's cursor.
WITH pending AS (
  SELECT c.path, c.prefix, f.key, f.size_bytes, f.last_modified
  FROM (SELECT *, CASE WHEN starts_with(last_incremental_file, bucket || '/')
              THEN substr(last_incremental_file, length(bucket) + 2)
              ELSE last_incremental_file END AS cursor FROM sync_control) c
  JOIN landed_files f ON starts_with(f.key, c.prefix || '/2') AND f.key > c.cursor)
SELECT path, key, size_bytes, key = max(key) OVER (PARTITION BY path) AS is_newest
FROM pending
