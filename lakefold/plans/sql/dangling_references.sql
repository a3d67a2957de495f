-- Accounts of unknown customers and transactions of unknown account numbers.
WITH customers AS (
  WITH valid AS (
  SELECT DISTINCT * FROM cust_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM valid) WHERE rn = 1)
  SELECT id, name, address, phone, email, registration_datetime FROM cust_snapshot s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
  UNION ALL SELECT id, name, address, phone, email, registration_datetime FROM latest WHERE cdc_operation <> 'DELETE'),
accounts AS (
  WITH valid AS (
  SELECT DISTINCT * FROM acct_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM valid) WHERE rn = 1)
  SELECT id, account_number, balance, customer_id FROM acct_snapshot s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
  UNION ALL SELECT id, account_number, balance, customer_id FROM latest WHERE cdc_operation <> 'DELETE'),
txns AS (
  WITH valid AS (
  SELECT DISTINCT * FROM txn_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) AS rn
    FROM valid) WHERE rn = 1)
  SELECT id, account_number, date, type, amount, description FROM txn_snapshot s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
  UNION ALL SELECT id, account_number, date, type, amount, description FROM latest WHERE cdc_operation <> 'DELETE')
SELECT 'bank_accounts' AS child_table, a.id AS child_id, CAST(a.customer_id AS VARCHAR) AS ref_value
FROM accounts a WHERE a.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = a.customer_id)
UNION ALL
SELECT 'transactions', t.id, t.account_number FROM txns t WHERE t.account_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_number = t.account_number)
