-- Rows per landed account file: distinct positions over snapshot and changes.
SELECT src_file AS file_name, count(DISTINCT row_in_file) AS rows
FROM (SELECT src_file, row_in_file FROM acct_snapshot
      UNION ALL SELECT src_file, row_in_file FROM acct_changes)
GROUP BY src_file
