-- Every retained order row with one customer row per id (smallest state, then city, nulls last).
WITH o AS (
    SELECT order_id, customer_id FROM order_headers
    WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
),
c AS (
    SELECT customer_id, customer_state, customer_city FROM (
        SELECT customer_id, customer_state, customer_city,
            row_number() OVER (PARTITION BY customer_id ORDER BY customer_state ASC NULLS LAST,
                customer_city ASC NULLS LAST) AS rn
        FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1
)
SELECT o.order_id, o.customer_id, c.customer_state, c.customer_city
FROM o LEFT JOIN c ON c.customer_id = o.customer_id
