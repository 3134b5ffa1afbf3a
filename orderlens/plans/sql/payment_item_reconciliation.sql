-- Orders whose exact payment total differs from item revenue by more than a cent.
WITH i AS (
    SELECT order_id, coalesce(sum(CAST(round(price * 100) AS BIGINT) + CAST(round(freight_value * 100) AS BIGINT)), 0) AS ic
    FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
),
p AS (
    SELECT order_id, coalesce(sum(CAST(round(payment_value * 100) AS BIGINT)), 0) AS pc
    FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT i.order_id, CAST(ic AS DOUBLE) / 100 AS items_total, CAST(pc AS DOUBLE) / 100 AS payments_total,
    CAST(pc - ic AS DOUBLE) / 100 AS difference
FROM i JOIN p ON p.order_id = i.order_id
WHERE abs(pc - ic) > 1
