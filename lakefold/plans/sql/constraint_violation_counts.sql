-- Violation counts per table and check over the current tables.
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
  UNION ALL SELECT id, account_number, date, type, amount, description FROM latest WHERE cdc_operation <> 'DELETE'),
checks AS (
  SELECT * FROM (VALUES ('customers', 'unique_email'), ('customers', 'not_null'),
    ('transactions', 'not_null'), ('bank_accounts', 'foreign_key'),
    ('transactions', 'foreign_key'), ('customers', 'length_precision'),
    ('bank_accounts', 'length_precision'), ('transactions', 'length_precision'))
    AS t(table_name, check_name)),
found AS (
  SELECT 'customers' AS table_name, 'unique_email' AS check_name FROM customers
    WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
  UNION ALL SELECT table_name, 'not_null' FROM (SELECT 'customers' AS table_name, id, 'name' AS column_name FROM customers WHERE name IS NULL
UNION ALL SELECT 'customers', id, 'address' FROM customers WHERE address IS NULL
UNION ALL SELECT 'customers', id, 'phone' FROM customers WHERE phone IS NULL
UNION ALL SELECT 'customers', id, 'email' FROM customers WHERE email IS NULL
UNION ALL SELECT 'customers', id, 'registration_datetime' FROM customers WHERE registration_datetime IS NULL
UNION ALL SELECT 'transactions', id, 'date' FROM txns WHERE date IS NULL
UNION ALL SELECT 'transactions', id, 'type' FROM txns WHERE type IS NULL
UNION ALL SELECT 'transactions', id, 'amount' FROM txns WHERE amount IS NULL)
  UNION ALL SELECT child_table, 'foreign_key' FROM (SELECT 'bank_accounts' AS child_table, a.id AS child_id, CAST(a.customer_id AS VARCHAR) AS ref_value
FROM accounts a WHERE a.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = a.customer_id)
UNION ALL
SELECT 'transactions', t.id, t.account_number FROM txns t WHERE t.account_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_number = t.account_number))
  UNION ALL SELECT table_name, 'length_precision' FROM (SELECT 'customers' AS table_name, id, 'name' AS column_name FROM customers WHERE length(name) > 100
UNION ALL SELECT 'customers', id, 'address' FROM customers WHERE length(address) > 255
UNION ALL SELECT 'customers', id, 'phone' FROM customers WHERE length(phone) > 100
UNION ALL SELECT 'customers', id, 'email' FROM customers WHERE length(email) > 100
UNION ALL SELECT 'bank_accounts', id, 'account_number' FROM accounts WHERE length(account_number) > 50
UNION ALL SELECT 'bank_accounts', id, 'balance' FROM accounts WHERE (balance IS NOT NULL AND (abs(balance) >= 1e13 OR abs(balance - round(balance, 2)) > 1e-9))
UNION ALL SELECT 'transactions', id, 'account_number' FROM txns WHERE length(account_number) > 50
UNION ALL SELECT 'transactions', id, 'type' FROM txns WHERE length(type) > 255
UNION ALL SELECT 'transactions', id, 'description' FROM txns WHERE length(description) > 255
UNION ALL SELECT 'transactions', id, 'amount' FROM txns WHERE (amount IS NOT NULL AND (abs(amount) >= 1e13 OR abs(amount - round(amount, 2)) > 1e-9))))
SELECT c.table_name, c.check_name,
       (SELECT count(*) FROM found f WHERE f.table_name = c.table_name
          AND f.check_name = c.check_name) AS violations
FROM checks c
