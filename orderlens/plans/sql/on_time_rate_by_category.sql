-- Five categories with the highest on-time rate.
WITH g AS (
    SELECT product_category_name_english,
        100.0::DOUBLE * count(*) FILTER (WHERE Is_Late = 0) / count(*) AS OnTime_Rate
    FROM order_fact WHERE Is_Late IS NOT NULL AND product_category_name_english IS NOT NULL
    GROUP BY product_category_name_english
),
r AS (SELECT *, row_number() OVER (ORDER BY OnTime_Rate DESC, product_category_name_english ASC) AS rk FROM g)
SELECT CAST(rk AS INTEGER) AS category_rank, product_category_name_english, OnTime_Rate FROM r WHERE rk <= 5
