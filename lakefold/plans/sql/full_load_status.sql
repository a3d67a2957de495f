-- Per control record: LOAD files, the newest LOAD time and whether to reload.
WITH loads AS (
  SELECT c.path, count(*) AS load_files, max(f.last_modified) AS newest_load_time
  FROM sync_control c JOIN landed_files f ON starts_with(f.key, c.prefix || '/LOAD')
  GROUP BY c.path)
SELECT c.path, coalesce(l.load_files, 0) AS load_files, l.newest_load_time,
       coalesce(l.newest_load_time > CAST(c.last_full_load_date AS TIMESTAMP), false) AS reload,
       CASE WHEN coalesce(l.newest_load_time > CAST(c.last_full_load_date AS TIMESTAMP), false)
            THEN l.newest_load_time ELSE CAST(c.last_full_load_date AS TIMESTAMP) END
         AS new_full_load_time
FROM sync_control c LEFT JOIN loads l ON l.path = c.path
