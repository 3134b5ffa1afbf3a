-- Ten categories by exact revenue, ties to the smaller name.
WITH g AS (
    SELECT product_category_name_english, coalesce(sum(CAST(round(Total_Revenue * 100) AS BIGINT)), 0) AS c
    FROM order_fact WHERE product_category_name_english IS NOT NULL GROUP BY product_category_name_english
),
r AS (SELECT *, row_number() OVER (ORDER BY c DESC, product_category_name_english ASC) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS category_rank, product_category_name_english, CAST(c AS DOUBLE) / 100 AS Total_Revenue
FROM r WHERE rk <= 10
