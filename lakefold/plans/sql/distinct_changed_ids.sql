-- Distinct ids changed per table and commit day.
WITH logs AS (
  SELECT 'customers' AS source_table, id, cdc_timestamp FROM cust_changes
  UNION ALL SELECT 'bank_accounts', id, cdc_timestamp FROM acct_changes
  UNION ALL SELECT 'transactions', id, cdc_timestamp FROM txn_changes)
SELECT source_table, CAST(cdc_timestamp AS DATE) AS day, count(DISTINCT id) AS ids
FROM logs WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL GROUP BY ALL
