-- Snapshot files holding an id that a valid file-order change touches.
WITH changed AS (SELECT DISTINCT id FROM acct_changes
                 WHERE id IS NOT NULL AND op IN ('I', 'U', 'D'))
SELECT s.src_file, count(DISTINCT s.id) AS changed_ids
FROM acct_snapshot s JOIN changed c ON c.id = s.id GROUP BY s.src_file
