-- Landed Parquet objects of the replicated tables (only % is a wildcard).
WITH parts AS (
  SELECT key, split_part(key, '/', 1) AS schema_name, split_part(key, '/', 2) AS table_name
  FROM landed_files WHERE key LIKE '%.parquet')
SELECT key, schema_name, table_name FROM parts
WHERE schema_name = 'public'
  AND (table_name IN ('customers', 'bank_accounts', 'transactions')
       OR table_name LIKE 'account%')
