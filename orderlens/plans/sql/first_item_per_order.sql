-- First item's product and seller per order, each chosen independently among non-null values.
WITH ids AS (SELECT DISTINCT order_id FROM order_items WHERE order_id IS NOT NULL),
fp AS (
    SELECT order_id, product_id FROM (
        SELECT order_id, product_id, row_number() OVER (PARTITION BY order_id
            ORDER BY order_item_id ASC NULLS LAST, product_id ASC) AS rn
        FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL) WHERE rn = 1
),
fs AS (
    SELECT order_id, seller_id FROM (
        SELECT order_id, seller_id, row_number() OVER (PARTITION BY order_id
            ORDER BY order_item_id ASC NULLS LAST, seller_id ASC) AS rn
        FROM order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL) WHERE rn = 1
)
SELECT ids.order_id, fp.product_id, fs.seller_id
FROM ids LEFT JOIN fp ON fp.order_id = ids.order_id LEFT JOIN fs ON fs.order_id = ids.order_id
