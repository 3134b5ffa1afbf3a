-- Retained order rows with calendar fields, floored day spans, lateness and speed bucket.
WITH h AS (
    SELECT order_id, customer_id, order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased,
        CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved,
        CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS carrier,
        CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered,
        CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated
    FROM order_headers
    WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
),
t AS (
    SELECT order_id, customer_id, order_status,
        CAST(year(purchased) AS INTEGER) AS Purchase_Year,
        CAST(month(purchased) AS INTEGER) AS Purchase_Month_Num,
        monthname(purchased) AS Purchase_Month_Name,
        CAST(quarter(purchased) AS INTEGER) AS Purchase_Quarter,
        CAST(weekofyear(purchased) AS INTEGER) AS Purchase_Week,
        CAST(floor((epoch(approved) - epoch(purchased)) / 86400) AS BIGINT) AS Days_To_Ship,
        CAST(floor((epoch(carrier) - epoch(approved)) / 86400) AS BIGINT) AS Days_In_Transit,
        CAST(floor((epoch(delivered) - epoch(purchased)) / 86400) AS BIGINT) AS Total_Delivery_Days,
        CAST(delivered > estimated AS INTEGER) AS Is_Late,
        CAST(floor((epoch(estimated) - epoch(delivered)) / 86400) AS BIGINT) AS Days_Early_Or_Late
    FROM h
)
SELECT *,
    CASE WHEN Total_Delivery_Days <= 7 THEN 'Fast' WHEN Total_Delivery_Days <= 14 THEN 'Normal'
         WHEN Total_Delivery_Days <= 21 THEN 'Slow' WHEN Total_Delivery_Days > 21 THEN 'Very Slow' END
        AS Delivery_Speed_Bucket
FROM t
