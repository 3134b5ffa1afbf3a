-- The six headline dashboard values over the fact.
WITH k AS (
    SELECT CAST(count(*) AS BIGINT) AS Total_Orders,
        CAST(sum(CAST(round(Total_Revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS Total_Revenue,
        CASE WHEN count(Is_Late) = 0 THEN NULL
             ELSE 100.0::DOUBLE * count(*) FILTER (WHERE Is_Late = 0) / count(Is_Late) END AS OnTime_Rate,
        sum(review_score) * 100 AS s, count(review_score) AS n,
        min(printf('%04d-%02d', Purchase_Year, Purchase_Month_Num)) FILTER (WHERE Purchase_Year IS NOT NULL AND Purchase_Month_Num IS NOT NULL) AS First_Period,
        max(printf('%04d-%02d', Purchase_Year, Purchase_Month_Num)) FILTER (WHERE Purchase_Year IS NOT NULL AND Purchase_Month_Num IS NOT NULL) AS Last_Period
    FROM order_fact
),
c AS (
    SELECT product_category_name_english AS cat, coalesce(sum(CAST(round(Total_Revenue * 100) AS BIGINT)), 0) AS r
    FROM order_fact WHERE product_category_name_english IS NOT NULL GROUP BY product_category_name_english
),
top AS (SELECT cat FROM c ORDER BY r DESC, cat ASC LIMIT 1)
SELECT Total_Orders, Total_Revenue, OnTime_Rate,
    CASE WHEN n = 0 THEN NULL
         WHEN 2 * (s % n) > n THEN CAST(s // n + 1 AS DOUBLE) / 100
         WHEN 2 * (s % n) = n AND (s // n) % 2 = 1 THEN CAST(s // n + 1 AS DOUBLE) / 100
         ELSE CAST(s // n AS DOUBLE) / 100 END AS Avg_Review,
    First_Period, Last_Period, (SELECT cat FROM top) AS Top_Category
FROM k
