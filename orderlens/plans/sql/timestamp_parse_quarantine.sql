-- Present timestamp text that is not a valid 'yyyy-MM-dd HH:mm:ss' time, one row per value.
WITH v AS (
    SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, order_id AS row_key, order_purchase_timestamp AS raw_value FROM order_headers
    UNION ALL SELECT 'order_headers', 'order_approved_at', order_id, order_approved_at FROM order_headers
    UNION ALL SELECT 'order_headers', 'order_delivered_carrier_date', order_id, order_delivered_carrier_date FROM order_headers
    UNION ALL SELECT 'order_headers', 'order_delivered_customer_date', order_id, order_delivered_customer_date FROM order_headers
    UNION ALL SELECT 'order_headers', 'order_estimated_delivery_date', order_id, order_estimated_delivery_date FROM order_headers
    UNION ALL SELECT 'order_items', 'shipping_limit_date', order_id, shipping_limit_date FROM order_items
    UNION ALL SELECT 'order_reviews', 'review_creation_date', review_id, review_creation_date FROM order_reviews
    UNION ALL SELECT 'order_reviews', 'review_answer_timestamp', review_id, review_answer_timestamp FROM order_reviews
)
SELECT table_name, column_name, row_key, raw_value FROM v
WHERE raw_value IS NOT NULL
  AND NOT (regexp_full_match(raw_value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           AND try_strptime(raw_value, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
