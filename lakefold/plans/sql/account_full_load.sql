-- The account snapshot tagged as inserts.
SELECT id, account_number, balance, customer_id, dms_timestamp, 'I' AS op FROM acct_snapshot
