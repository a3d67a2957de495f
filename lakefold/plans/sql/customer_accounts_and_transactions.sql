-- Per current customer: accounts, their total balance and their transactions.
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
per_account AS (SELECT account_number, count(*) AS n FROM txns
                WHERE account_number IS NOT NULL GROUP BY account_number),
acct_stats AS (SELECT customer_id, count(*) AS accounts, sum(balance) AS total_balance
               FROM accounts WHERE customer_id IS NOT NULL GROUP BY customer_id),
txn_stats AS (SELECT a.customer_id, sum(p.n) AS transactions FROM accounts a
              JOIN per_account p ON a.account_number = p.account_number GROUP BY a.customer_id)
SELECT c.id, coalesce(s.accounts, 0) AS accounts, coalesce(s.total_balance, 0.0) AS total_balance,
       CAST(coalesce(t.transactions, 0) AS BIGINT) AS transactions
FROM customers c LEFT JOIN acct_stats s ON s.customer_id = c.id
LEFT JOIN txn_stats t ON t.customer_id = c.id
