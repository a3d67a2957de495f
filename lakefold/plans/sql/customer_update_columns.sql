-- For each customer update, the columns that differ from the event before it.
WITH valid AS (
  SELECT DISTINCT * FROM cust_changes
  WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL
    AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')),
events AS (
  SELECT id, name, address, phone, email, registration_datetime, NULL::TIMESTAMP AS cdc_timestamp, 'SNAPSHOT' AS cdc_operation, src_file,
         row_in_file, 0 AS kind FROM cust_snapshot
  UNION ALL
  SELECT id, name, address, phone, email, registration_datetime, cdc_timestamp, cdc_operation, src_file, row_in_file, 1 FROM valid),
framed AS (
  SELECT *,
    lag(cdc_operation) OVER w AS p_op, lag(name) OVER w AS p_name,
    lag(address) OVER w AS p_address, lag(phone) OVER w AS p_phone,
    lag(email) OVER w AS p_email, lag(registration_datetime) OVER w AS p_reg,
    lag(kind) OVER w AS p_kind
  FROM events
  WINDOW w AS (PARTITION BY id ORDER BY kind, cdc_timestamp, src_file, row_in_file))
SELECT src_file, row_in_file, id,
  list_filter([
    CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
    CASE WHEN address IS DISTINCT FROM p_address THEN 'address' END,
    CASE WHEN phone IS DISTINCT FROM p_phone THEN 'phone' END,
    CASE WHEN email IS DISTINCT FROM p_email THEN 'email' END,
    CASE WHEN registration_datetime IS DISTINCT FROM p_reg THEN 'registration_datetime' END],
    lambda x: x IS NOT NULL) AS changed_columns
FROM framed
WHERE cdc_operation = 'UPDATE' AND p_kind IS NOT NULL AND p_op <> 'DELETE'
