-- Ten categories by exact mean order freight ratio, shown as a percent at 2 dp.
WITH g AS (
    SELECT product_category_name_english, sum(CAST(round(Freight_Ratio * 10000) AS BIGINT)) AS s, count(*) AS n
    FROM order_fact WHERE product_category_name_english IS NOT NULL AND Freight_Ratio IS NOT NULL
    GROUP BY product_category_name_english
),
r AS (SELECT *, row_number() OVER (ORDER BY CAST(s AS DOUBLE) / n DESC, product_category_name_english ASC) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS category_rank, product_category_name_english,
    CASE WHEN 2 * (s % n) > n THEN CAST(s // n + 1 AS DOUBLE) / 100
         WHEN 2 * (s % n) = n AND (s // n) % 2 = 1 THEN CAST(s // n + 1 AS DOUBLE) / 100
         ELSE CAST(s // n AS DOUBLE) / 100 END AS Freight_Pct
FROM r WHERE rk <= 10
