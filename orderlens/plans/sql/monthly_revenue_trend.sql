-- Revenue (2 dp) and orders per purchase month.
SELECT printf('%04d-%02d', Purchase_Year, Purchase_Month_Num) AS Period,
    CAST(coalesce(sum(CAST(round(Total_Revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS Total_Revenue,
    CAST(count(*) AS BIGINT) AS Order_Count
FROM order_fact WHERE Purchase_Year IS NOT NULL AND Purchase_Month_Num IS NOT NULL
GROUP BY Purchase_Year, Purchase_Month_Num
