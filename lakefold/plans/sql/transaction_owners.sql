-- Current transactions with the account version that held their number at their time.
WITH txn_valid AS (
    SELECT DISTINCT * FROM txn_changes
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
), txn_latest AS (
    SELECT * FROM txn_valid
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) = 1
), transactions AS (
    SELECT id, account_number, date, type, amount FROM txn_latest WHERE cdc_operation <> 'DELETE'
    UNION ALL
    SELECT id, account_number, date, type, amount FROM txn_snapshot WHERE id NOT IN (SELECT id FROM txn_latest)
), events AS (
    SELECT id, account_number, customer_id, NULL::timestamp AS began, 'SNAPSHOT' AS operation, '' AS file, 0 AS place
    FROM acct_snapshot
    UNION
    SELECT id, account_number, customer_id, cdc_timestamp, cdc_operation, src_file, row_in_file FROM acct_changes
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
), versions AS (
    SELECT *, lead(began) OVER (PARTITION BY id ORDER BY began NULLS FIRST, file, place) AS until,
           lead(id) OVER (PARTITION BY id ORDER BY began NULLS FIRST, file, place) IS NULL AS still FROM events
), owners AS (
    SELECT t.id, min(v.id) AS account_id, arg_min(struct_pack(c := v.customer_id), v.id).c AS customer_id
    FROM transactions t JOIN versions v ON v.account_number = t.account_number
    WHERE t.date IS NOT NULL AND v.operation <> 'DELETE' AND (v.began IS NULL OR v.began <= t.date) AND (v.still OR t.date < v.until)
    GROUP BY t.id
)
SELECT t.*, o.account_id, o.customer_id FROM transactions t LEFT JOIN owners o ON o.id = t.id
