-- Ten categories with the highest late rate among known flags, rounded to 2 dp then ranked.
WITH g AS (
    SELECT product_category_name_english, count(*) FILTER (WHERE Is_Late = 1) AS l, count(*) AS n
    FROM order_fact WHERE Is_Late IS NOT NULL AND product_category_name_english IS NOT NULL
    GROUP BY product_category_name_english
),
m AS (
    SELECT *, l * 10000 AS s FROM g
),
q AS (
    SELECT product_category_name_english, l, n,
        CASE WHEN 2 * (s % n) > n THEN CAST(s // n + 1 AS DOUBLE) / 100
             WHEN 2 * (s % n) = n AND (s // n) % 2 = 1 THEN CAST(s // n + 1 AS DOUBLE) / 100
             ELSE CAST(s // n AS DOUBLE) / 100 END AS rate
    FROM m
),
r AS (SELECT *, row_number() OVER (ORDER BY rate DESC, product_category_name_english ASC) AS rk FROM q)
SELECT CAST(rk AS INTEGER) AS category_rank, product_category_name_english, CAST(l AS BIGINT) AS Late_Count,
    CAST(n AS BIGINT) AS Total, rate AS "Late_Rate_%"
FROM r WHERE rk <= 10
