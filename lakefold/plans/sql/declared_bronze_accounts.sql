-- The raw account changes with the declared bronze columns; extra_note is not landed.
SELECT op, id, account_number, balance, customer_id, cdc_timestamp, cdc_operation,
       NULL::VARCHAR AS extra_note
FROM acct_changes
