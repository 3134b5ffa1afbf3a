-- Every day and state, with the orders that were placed, delivered, open and overdue on it.
WITH h AS (
    SELECT DISTINCT order_id, customer_id, order_status,
        CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE) AS placed,
        CAST(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS delivered,
        CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS due
    FROM order_headers
    WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
),
c AS (SELECT customer_id, min(customer_state) AS customer_state FROM customers GROUP BY customer_id),
o AS (
    SELECT h.*, customer_state FROM h JOIN c USING (customer_id)
    WHERE placed IS NOT NULL AND customer_state IS NOT NULL
        AND NOT (delivered IS NULL AND coalesce(order_status = 'delivered', false))
),
grid AS (
    SELECT CAST(d AS DATE) AS "Date", customer_state
    FROM (SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY)) AS d FROM o),
         (SELECT DISTINCT customer_state FROM o)
)
SELECT "Date", g.customer_state,
    count(*) FILTER (placed = "Date") AS Placed_Count,
    count(*) FILTER (delivered = "Date") AS Delivered_Count,
    count(*) FILTER (placed <= "Date" AND (delivered IS NULL OR delivered > "Date")) AS Open_Count,
    count(*) FILTER (placed <= "Date" AND (delivered IS NULL OR delivered > "Date") AND due <= "Date") AS Overdue_Count
FROM grid g JOIN o ON o.customer_state = g.customer_state
GROUP BY "Date", g.customer_state
