-- All account changes at each id's greatest commit time, ties and copies kept.
WITH newest AS (
  SELECT id, max(cdc_timestamp) AS ts FROM acct_changes WHERE id IS NOT NULL GROUP BY id)
SELECT c.id, c.cdc_operation, c.account_number, c.balance, c.customer_id, c.cdc_timestamp
FROM acct_changes c JOIN newest n ON c.id = n.id AND c.cdc_timestamp = n.ts
WHERE c.cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
