-- The month with the most orders, the earliest on a tie.
SELECT Period, Order_Count FROM (
    SELECT printf('%04d-%02d', Purchase_Year, Purchase_Month_Num) AS Period, CAST(count(*) AS BIGINT) AS Order_Count
    FROM order_fact WHERE Purchase_Year IS NOT NULL AND Purchase_Month_Num IS NOT NULL
    GROUP BY Purchase_Year, Purchase_Month_Num)
ORDER BY Order_Count DESC, Period ASC LIMIT 1
