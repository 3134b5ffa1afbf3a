-- Products by revenue, the share reached with each, and the class by the share reached before it.
WITH sold AS (
    SELECT product_id, sum(CAST(price AS DECIMAL(18, 2)) + CAST(freight_value AS DECIMAL(18, 2))) AS revenue
    FROM order_items
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_headers WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
    GROUP BY product_id
),
ranked AS (
    SELECT product_id, coalesce(revenue, 0) AS revenue,
        row_number() OVER by_revenue AS revenue_rank,
        sum(coalesce(revenue, 0)) OVER by_revenue AS reached,
        sum(coalesce(revenue, 0)) OVER () AS total
    FROM sold
    WINDOW by_revenue AS (ORDER BY coalesce(revenue, 0) DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, revenue_rank, CAST(revenue AS DOUBLE) AS Revenue,
    CASE WHEN total <> 0 THEN 100.0 * CAST(reached AS DOUBLE) / CAST(total AS DOUBLE) END AS Cumulative_Pct,
    CASE WHEN total = 0 THEN 'C' WHEN (reached - revenue) * 100 < total * 80 THEN 'A'
         WHEN (reached - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
