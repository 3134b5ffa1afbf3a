-- The finding ratios, each from its own report over the fact.
WITH lateness AS (
    SELECT Is_Late, avg(review_score) AS a FROM order_fact
    WHERE review_score IS NOT NULL AND Is_Late IS NOT NULL GROUP BY Is_Late
),
cat_rev AS (
    SELECT product_category_name_english AS cat, coalesce(sum(CAST(round(Total_Revenue * 100) AS BIGINT)), 0) AS c
    FROM order_fact WHERE product_category_name_english IS NOT NULL GROUP BY 1
),
ranked_rev AS (SELECT c, row_number() OVER (ORDER BY c DESC, cat ASC) AS rk FROM cat_rev),
cat_late AS (
    SELECT product_category_name_english AS cat, count(*) FILTER (WHERE Is_Late = 1) * 10000 AS s, count(*) AS n
    FROM order_fact WHERE Is_Late IS NOT NULL AND product_category_name_english IS NOT NULL GROUP BY 1
),
late_rates AS (
    SELECT cat, CASE WHEN 2 * (s % n) > n THEN CAST(s // n + 1 AS DOUBLE) / 100
                     WHEN 2 * (s % n) = n AND (s // n) % 2 = 1 THEN CAST(s // n + 1 AS DOUBLE) / 100
                     ELSE CAST(s // n AS DOUBLE) / 100 END AS rate
    FROM cat_late
),
overall AS (
    SELECT 100.0::DOUBLE * count(*) FILTER (WHERE Is_Late = 0) / nullif(count(*), 0) AS on_time
    FROM order_fact WHERE Is_Late IS NOT NULL
),
months AS (
    SELECT printf('%04d-%02d', Purchase_Year, Purchase_Month_Num) AS p, count(*) AS n
    FROM order_fact WHERE Purchase_Year IS NOT NULL AND Purchase_Month_Num IS NOT NULL GROUP BY 1
),
pay AS (
    SELECT payment_type, count(*) AS n FROM order_fact WHERE payment_type IS NOT NULL GROUP BY 1
)
SELECT
    (SELECT a FROM lateness WHERE Is_Late = 0) - (SELECT a FROM lateness WHERE Is_Late = 1) AS review_gap,
    CAST((SELECT c FROM ranked_rev WHERE rk = 1) AS DOUBLE) / nullif((SELECT c FROM ranked_rev WHERE rk = 2), 0) AS top_category_lead,
    (SELECT max(rate) FROM late_rates) / nullif(100.0 - (SELECT on_time FROM overall), 0) AS late_category_ratio,
    CAST((SELECT max(n) FROM months) AS DOUBLE) / nullif((SELECT n FROM months ORDER BY p LIMIT 1), 0) AS peak_growth,
    100.0::DOUBLE * (SELECT n FROM pay WHERE payment_type = 'credit_card') / nullif((SELECT sum(n) FROM pay), 0) AS credit_card_share
