-- Payments of each order split among its sellers by sales, in whole cents that add up to what was paid.
WITH paid AS (
    SELECT order_id, CAST(sum(cents) AS HUGEINT) AS paid FROM (
        SELECT order_id, payment_sequential, min(CAST(round(payment_value * 100) AS BIGINT)) AS cents
        FROM order_payments GROUP BY order_id, payment_sequential)
    WHERE order_id IN (SELECT order_id FROM order_headers
                       WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
    GROUP BY order_id
),
sales AS (
    SELECT order_id, seller_id,
        CAST(sum(coalesce(round(price * 100), 0) + coalesce(round(freight_value * 100), 0)) AS HUGEINT) AS sales
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id, seller_id
),
shares AS (
    SELECT order_id, seller_id, sales, paid, paid * sales // total AS part, paid * sales % total AS lost
    FROM (SELECT *, sum(sales) OVER (PARTITION BY order_id) AS total FROM sales) JOIN paid USING (order_id)
    WHERE total <> 0
)
SELECT order_id, seller_id, sales / 100.0 AS sales_value,
    (part + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, seller_id ASC NULLS LAST)
                      <= paid - sum(part) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END) / 100.0 AS paid_amount
FROM shares
UNION ALL
SELECT order_id, NULL, 0.0, paid / 100.0 FROM paid WHERE order_id NOT IN (SELECT order_id FROM shares)
