-- Frequency of each value (null included) of four fact columns, as a share of all rows.
WITH t AS (SELECT count(*) AS rows FROM order_fact),
v AS (
    SELECT 'order_status' AS column_name, order_status AS value FROM order_fact
    UNION ALL SELECT 'Delivery_Speed_Bucket', Delivery_Speed_Bucket FROM order_fact
    UNION ALL SELECT 'Satisfaction_Label', Satisfaction_Label FROM order_fact
    UNION ALL SELECT 'payment_type', payment_type FROM order_fact
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS "Count", 100.0::DOUBLE * count(*) / max(t.rows) AS Pct
FROM v, t GROUP BY column_name, value
