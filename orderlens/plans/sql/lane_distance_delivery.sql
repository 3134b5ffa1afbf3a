-- Per seller-state to customer-state lane: orders, mean centroid distance, mean delivery days, late rate.
WITH o AS (
    SELECT order_id, customer_id,
        CAST(floor((epoch(delivered) - epoch(purchased)) / 86400) AS BIGINT) AS days,
        CAST(delivered > estimated AS INTEGER) AS late
    FROM (
        SELECT order_id, customer_id,
            CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased,
            CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered,
            CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated
        FROM order_headers
        WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
),
c AS (
    SELECT customer_id, customer_state, customer_zip_code_prefix AS c_zip FROM (
        SELECT customer_id, customer_state, customer_zip_code_prefix, row_number() OVER (PARTITION BY customer_id
            ORDER BY customer_state ASC NULLS LAST, customer_city ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST) AS rn
        FROM customers WHERE customer_id IS NOT NULL) WHERE rn = 1
),
fs AS (
    SELECT order_id, seller_id FROM (
        SELECT order_id, seller_id, row_number() OVER (PARTITION BY order_id
            ORDER BY order_item_id ASC NULLS LAST, seller_id ASC) AS rn
        FROM order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL) WHERE rn = 1
),
g AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM (SELECT DISTINCT * FROM geolocation)
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY 1
),
j AS (
    SELECT o.order_id, fs.seller_id, c.customer_state, s.seller_state, o.days, o.late, cg.lat AS lat1, cg.lng AS lng1, sg.lat AS lat2, sg.lng AS lng2
    FROM o LEFT JOIN fs ON fs.order_id = o.order_id
    LEFT JOIN c ON c.customer_id = o.customer_id
    LEFT JOIN sellers s ON s.seller_id = fs.seller_id
    LEFT JOIN g cg ON cg.zip = c.c_zip
    LEFT JOIN g sg ON sg.zip = s.seller_zip_code_prefix
)
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS Order_Count,
    avg(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
        + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng1) / 2), 2))))) AS Avg_Distance_Km,
    avg(days) AS Avg_Total_Delivery_Days,
    CASE WHEN count(late) = 0 THEN NULL ELSE 100.0::DOUBLE * count(*) FILTER (WHERE late = 1) / count(late) END AS Late_Rate
FROM j WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
