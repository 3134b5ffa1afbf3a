-- Runs of a buyer's orders with the same zip prefix, as periods.
WITH h AS (
    SELECT DISTINCT order_id, customer_id,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS seen
    FROM order_headers
),
c AS (
    SELECT * FROM customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_state NULLS LAST, customer_city NULLS LAST) = 1
),
s AS (
    SELECT order_id, seen, customer_unique_id, customer_zip_code_prefix AS zip, customer_city, customer_state,
        row_number() OVER w AS n, lag(customer_zip_code_prefix) OVER w AS old_zip
    FROM h JOIN c USING (customer_id) WHERE seen IS NOT NULL
    WINDOW w AS (PARTITION BY customer_unique_id ORDER BY seen, order_id)
),
p AS (
    SELECT *, sum(CASE WHEN n = 1 OR zip IS DISTINCT FROM old_zip THEN 1 ELSE 0 END)
        OVER (PARTITION BY customer_unique_id ORDER BY n) AS period_no
    FROM s
)
SELECT customer_unique_id, CAST(period_no AS INTEGER) AS period_no, any_value(zip) AS zip_code_prefix,
    arg_max(customer_city, n) AS customer_city, arg_max(customer_state, n) AS customer_state,
    min(seen) AS valid_from,
    lead(min(seen)) OVER (PARTITION BY customer_unique_id ORDER BY period_no) AS valid_to,
    count(*) AS Order_Count
FROM p GROUP BY customer_unique_id, period_no
