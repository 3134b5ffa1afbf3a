-- Revenue by customer state and purchase year (null when the state has no order that year).
SELECT customer_state,
    CAST(CASE WHEN count(*) FILTER (WHERE Purchase_Year = 2016) = 0 THEN NULL
         ELSE coalesce(sum(CAST(round(Total_Revenue * 100) AS BIGINT)) FILTER (WHERE Purchase_Year = 2016), 0) END AS DOUBLE) / 100 AS Revenue_2016,
    CAST(CASE WHEN count(*) FILTER (WHERE Purchase_Year = 2017) = 0 THEN NULL
         ELSE coalesce(sum(CAST(round(Total_Revenue * 100) AS BIGINT)) FILTER (WHERE Purchase_Year = 2017), 0) END AS DOUBLE) / 100 AS Revenue_2017,
    CAST(CASE WHEN count(*) FILTER (WHERE Purchase_Year = 2018) = 0 THEN NULL
         ELSE coalesce(sum(CAST(round(Total_Revenue * 100) AS BIGINT)) FILTER (WHERE Purchase_Year = 2018), 0) END AS DOUBLE) / 100 AS Revenue_2018
FROM order_fact WHERE customer_state IS NOT NULL GROUP BY customer_state
