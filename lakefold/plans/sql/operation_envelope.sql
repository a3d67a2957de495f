-- Long operation name derived from the short code, and whether both agree.
WITH d AS (SELECT DISTINCT src_file, row_in_file, op, cdc_operation FROM acct_changes),
e AS (SELECT *, CASE op WHEN 'I' THEN 'INSERT' WHEN 'U' THEN 'UPDATE' WHEN 'D' THEN 'DELETE'
                END AS derived_operation FROM d)
SELECT src_file, row_in_file, op, cdc_operation, derived_operation,
       coalesce(derived_operation = cdc_operation, false) AS consistent FROM e
