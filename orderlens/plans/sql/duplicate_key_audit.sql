-- Rows beyond the first per key (first column) and per whole row.
SELECT 'order_headers' AS table_name, 'order_id' AS key_column,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_headers)) AS BIGINT) AS duplicate_key_rows,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS BIGINT) AS repeated_rows
FROM order_headers
UNION ALL SELECT 'order_items', 'order_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_items)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) FROM order_items
UNION ALL SELECT 'products', 'product_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) FROM products
UNION ALL SELECT 'category_translation', 'product_category_name', count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) FROM category_translation
UNION ALL SELECT 'order_reviews', 'review_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) FROM order_reviews
UNION ALL SELECT 'order_payments', 'order_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_payments)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) FROM order_payments
UNION ALL SELECT 'sellers', 'seller_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) FROM sellers
UNION ALL SELECT 'customers', 'customer_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) FROM customers
UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', count(*) - (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) FROM geolocation
UNION ALL SELECT 'order_fact', 'order_id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_fact)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_fact)) FROM order_fact
