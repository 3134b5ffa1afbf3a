-- Min, max, mean and exact median of four fact measures.
WITH v AS (
    SELECT 'Total_Revenue' AS column_name, CAST(Total_Revenue AS DOUBLE) AS x FROM order_fact
    UNION ALL SELECT 'Total_Delivery_Days', CAST(Total_Delivery_Days AS DOUBLE) FROM order_fact
    UNION ALL SELECT 'Days_To_Ship', CAST(Days_To_Ship AS DOUBLE) FROM order_fact
    UNION ALL SELECT 'review_score', CAST(review_score AS DOUBLE) FROM order_fact
)
SELECT column_name, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    quantile_cont(x, 0.5) AS median_value
FROM v GROUP BY column_name
