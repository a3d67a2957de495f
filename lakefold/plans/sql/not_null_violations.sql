-- NULLs in NOT NULL columns of the current customers and transactions.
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
SELECT 'customers' AS table_name, id, 'name' AS column_name FROM customers WHERE name IS NULL
UNION ALL SELECT 'customers', id, 'address' FROM customers WHERE address IS NULL
UNION ALL SELECT 'customers', id, 'phone' FROM customers WHERE phone IS NULL
UNION ALL SELECT 'customers', id, 'email' FROM customers WHERE email IS NULL
UNION ALL SELECT 'customers', id, 'registration_datetime' FROM customers WHERE registration_datetime IS NULL
UNION ALL SELECT 'transactions', id, 'date' FROM txns WHERE date IS NULL
UNION ALL SELECT 'transactions', id, 'type' FROM txns WHERE type IS NULL
UNION ALL SELECT 'transactions', id, 'amount' FROM txns WHERE amount IS NULL
