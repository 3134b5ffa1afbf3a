-- Per category of a repeat buyer's first order: later orders and how many changed category.
WITH o AS (
    SELECT order_id, min(customer_id) AS customer_id, min(p) AS p FROM (
        SELECT order_id, customer_id,
            CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS p
        FROM order_headers
        WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
    WHERE p IS NOT NULL GROUP BY order_id
),
fp AS (
    SELECT order_id, product_id FROM (
        SELECT order_id, product_id, row_number() OVER (PARTITION BY order_id
            ORDER BY order_item_id ASC NULLS LAST, product_id ASC) AS rn
        FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL) WHERE rn = 1
),
pd AS (
    SELECT p.product_id, coalesce(t.product_category_name_english, p.product_category_name, 'uncategorized') AS cat
    FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
c AS (
    SELECT customer_id, customer_unique_id FROM (
        SELECT customer_id, customer_unique_id, row_number() OVER (PARTITION BY customer_id
            ORDER BY customer_state ASC NULLS LAST, customer_city ASC NULLS LAST,
                     customer_zip_code_prefix ASC NULLS LAST, customer_unique_id ASC NULLS LAST) AS rn
        FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1
),
po AS (
    SELECT c.customer_unique_id AS u, o.order_id, o.p, pd.cat
    FROM o JOIN fp ON fp.order_id = o.order_id JOIN pd ON pd.product_id = fp.product_id
    JOIN c ON c.customer_id = o.customer_id
    WHERE pd.cat IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY u ORDER BY p, order_id) AS rk, count(*) OVER (PARTITION BY u) AS n FROM po
),
firsts AS (SELECT u, cat AS first_cat FROM ranked WHERE rk = 1 AND n >= 2)
SELECT f.first_cat AS product_category_name_english, CAST(count(DISTINCT r.u) AS BIGINT) AS Repeat_Buyers,
    CAST(count(*) AS BIGINT) AS Later_Orders,
    CAST(count(*) FILTER (WHERE r.cat <> f.first_cat) AS BIGINT) AS Cross_Category_Orders,
    100.0::DOUBLE * count(*) FILTER (WHERE r.cat <> f.first_cat) / count(*) AS Cross_Share
FROM ranked r JOIN firsts f ON f.u = r.u
WHERE r.rk > 1
GROUP BY f.first_cat
