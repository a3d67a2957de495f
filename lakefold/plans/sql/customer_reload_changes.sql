-- Customers that differ between the snapshot and the current table, as change rows.
WITH latest AS (
    SELECT * FROM cust_changes
    WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, src_file DESC, row_in_file DESC) = 1
), old AS (
    SELECT id, name, address, phone, email, registration_datetime FROM cust_snapshot
), new AS (
    SELECT id, name, address, phone, email, registration_datetime FROM latest WHERE cdc_operation <> 'DELETE'
    UNION ALL
    SELECT * FROM old WHERE id NOT IN (SELECT id FROM latest)
), changed AS (
    SELECT 'INSERT' AS cdc_operation, * FROM new WHERE id NOT IN (SELECT id FROM old)
    UNION ALL
    SELECT 'DELETE', id, NULL, NULL, NULL, NULL, NULL FROM old WHERE id NOT IN (SELECT id FROM new)
    UNION ALL
    SELECT 'UPDATE', * FROM (SELECT * FROM new WHERE id IN (SELECT id FROM old) EXCEPT SELECT * FROM old)
)
SELECT left(cdc_operation, 1) AS op, id, name, address, phone, email, registration_datetime,
       TIMESTAMP '2024-04-01 00:00:00' AS cdc_timestamp, cdc_operation FROM changed
