-- One alert per order with a late retained row, from its latest delivered row.
WITH t AS (
    SELECT order_id,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_at,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated_at
    FROM order_headers
    WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
),
l AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY delivered_at DESC) AS rn
    FROM t WHERE delivered_at > estimated_at
)
SELECT order_id, delivered_at, estimated_at,
    CAST(-floor((epoch(estimated_at) - epoch(delivered_at)) / 86400) AS BIGINT) AS days_late
FROM l WHERE rn = 1
