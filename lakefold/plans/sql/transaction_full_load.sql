-- The transaction snapshot tagged as inserts.
SELECT id, account_number, date, type, amount, description, 'I' AS op FROM txn_snapshot
