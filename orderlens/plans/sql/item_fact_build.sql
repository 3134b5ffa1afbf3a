-- Item lines of retained orders with their own category and seller, and the order's date, lateness and buyer's state.
WITH h AS (
    SELECT DISTINCT order_id, customer_id,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS placed,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS due
    FROM order_headers
    WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
),
c AS (SELECT customer_id, min(customer_state) AS customer_state FROM customers GROUP BY customer_id)
SELECT i.order_id, i.order_item_id, CAST(placed AS DATE) AS purchase_date, CAST(delivered > due AS INT) AS Is_Late,
    i.product_id,
    CASE WHEN p.product_id IS NOT NULL
         THEN coalesce(t.product_category_name_english, p.product_category_name, 'uncategorized') END AS product_category_name_english,
    i.seller_id, s.seller_state, c.customer_state, i.price, i.freight_value, i.price + i.freight_value AS item_revenue
FROM order_items i
JOIN h USING (order_id)
LEFT JOIN c ON c.customer_id = h.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
LEFT JOIN sellers s ON s.seller_id = i.seller_id
