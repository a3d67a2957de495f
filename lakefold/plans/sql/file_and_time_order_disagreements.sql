-- Accounts whose winning change differs between file order and change-time order.
WITH both_ok AS (
  SELECT DISTINCT * FROM acct_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND op IN ('I', 'U', 'D')
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY src_file DESC, row_in_file DESC) AS rn FROM both_ok) WHERE rn = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn FROM both_ok)
      WHERE rn = 1)
SELECT f.id, f.src_file AS file_winner_file, f.row_in_file AS file_winner_row,
       t.src_file AS time_winner_file, t.row_in_file AS time_winner_row,
       t.cdc_timestamp AS time_winner_ts
FROM f JOIN t ON f.id = t.id
WHERE f.src_file <> t.src_file OR f.row_in_file <> t.row_in_file
