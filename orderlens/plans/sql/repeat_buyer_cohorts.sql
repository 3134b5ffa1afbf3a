-- Buyers and repeat buyers per month of each buyer's first retained purchase.
WITH o AS (
    SELECT order_id, customer_id, CAST(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS d
    FROM order_headers
    WHERE (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
      AND regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
),
c AS (
    SELECT customer_id, customer_unique_id FROM (
        SELECT customer_id, customer_unique_id, row_number() OVER (PARTITION BY customer_id
            ORDER BY customer_state ASC NULLS LAST, customer_city ASC NULLS LAST,
                     customer_zip_code_prefix ASC NULLS LAST, customer_unique_id ASC NULLS LAST) AS rn
        FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1
),
b AS (
    SELECT c.customer_unique_id AS u, min(o.d) AS first, count(DISTINCT o.order_id) AS n
    FROM o JOIN c ON c.customer_id = o.customer_id
    WHERE o.d IS NOT NULL AND c.customer_unique_id IS NOT NULL
    GROUP BY 1
)
SELECT strftime(first, '%Y-%m') AS Cohort, CAST(count(*) AS BIGINT) AS Buyers,
    CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS Repeat_Buyers,
    100.0::DOUBLE * count(*) FILTER (WHERE n > 1) / count(*) AS Repeat_Rate
FROM b GROUP BY 1
