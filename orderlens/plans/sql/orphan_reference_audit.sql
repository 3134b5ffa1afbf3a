-- Child rows whose non-null reference matches no parent value.
SELECT 'order_items.order_id' AS link, CAST(count(*) AS BIGINT) AS child_rows,
    CAST(count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)) AS BIGINT) AS orphan_rows
FROM order_items WHERE order_id IS NOT NULL
UNION ALL SELECT 'order_reviews.order_id', count(*),
    count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))
FROM order_reviews WHERE order_id IS NOT NULL
UNION ALL SELECT 'order_payments.order_id', count(*),
    count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))
FROM order_payments WHERE order_id IS NOT NULL
UNION ALL SELECT 'order_headers.customer_id', count(*),
    count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
FROM order_headers WHERE customer_id IS NOT NULL
UNION ALL SELECT 'order_items.product_id', count(*),
    count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
FROM order_items WHERE product_id IS NOT NULL
UNION ALL SELECT 'order_items.seller_id', count(*),
    count(*) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))
FROM order_items WHERE seller_id IS NOT NULL
UNION ALL SELECT 'products.product_category_name', count(*),
    count(*) FILTER (WHERE product_category_name NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL))
FROM products WHERE product_category_name IS NOT NULL
