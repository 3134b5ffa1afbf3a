-- Pairs of products in one order, with their lift over all baskets.
WITH basket AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_headers WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
),
single AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY product_id),
pair AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    CAST(pair_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM basket) / (a.orders * b.orders) AS lift
FROM pair JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
