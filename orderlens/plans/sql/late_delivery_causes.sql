-- Late orders with how late they and their hand-over were, and whose fault that is.
WITH h AS (
    SELECT DISTINCT order_id,
        CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS carrier,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS due
    FROM order_headers
    WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
),
i AS (
    SELECT order_id,
        arg_min(seller_id, (coalesce(order_item_id, 2147483647), seller_id)) FILTER (seller_id IS NOT NULL) AS seller_id,
        max(CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END) AS deadline
    FROM order_items GROUP BY order_id
),
s AS (
    SELECT order_id, seller_id, date_diff('second', due, delivered) AS late_seconds,
        CASE WHEN carrier <= deadline THEN 0 ELSE date_diff('second', deadline, carrier) END AS overrun_seconds
    FROM h LEFT JOIN i USING (order_id)
    WHERE delivered > due
)
SELECT *, CASE WHEN overrun_seconds IS NULL THEN 'Unknown' WHEN overrun_seconds = 0 THEN 'Carrier'
    WHEN overrun_seconds >= late_seconds THEN 'Seller' ELSE 'Both' END AS cause
FROM s
