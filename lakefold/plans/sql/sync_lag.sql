-- How far each synced table is behind its landed change files.
WITH pending AS (
  SELECT c.path, c.prefix, f.key, f.size_bytes, f.last_modified
  FROM (SELECT *, CASE WHEN starts_with(last_incremental_file, bucket || '/')
              THEN substr(last_incremental_file, length(bucket) + 2)
              ELSE last_incremental_file END AS cursor FROM sync_control) c
  JOIN landed_files f ON starts_with(f.key, c.prefix || '/2') AND f.key > c.cursor),
agg AS (SELECT path, count(*) AS n, sum(size_bytes) AS bytes, min(last_modified) AS oldest
        FROM pending GROUP BY path),
c AS (SELECT path, prefix, CASE WHEN starts_with(last_incremental_file, bucket || '/')
              THEN substr(last_incremental_file, length(bucket) + 2)
              ELSE last_incremental_file END AS cursor FROM sync_control)
SELECT c.path, c.cursor, coalesce(a.n, 0) AS pending_files,
       CAST(coalesce(a.bytes, 0) AS BIGINT) AS pending_bytes, a.oldest AS oldest_pending_time,
       c.cursor = c.prefix || '/0.parquet'
         OR EXISTS (SELECT 1 FROM landed_files f WHERE f.key = c.cursor) AS cursor_valid
FROM c LEFT JOIN agg a ON a.path = c.path
