-- Final per-day counts of retained orders and delivered orders.
SELECT CAST(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date,
    CAST(count(*) AS BIGINT) AS Order_Count,
    CAST(count(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS Delivered_Count
FROM order_headers
WHERE (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
  AND regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1
