-- Five customer states with the most orders, mean review rounded half to even.
WITH g AS (
    SELECT customer_state, count(*) AS v, sum(review_score) * 100 AS s, count(review_score) AS n
    FROM order_fact WHERE customer_state IS NOT NULL GROUP BY customer_state
),
r AS (
    SELECT customer_state, v,
        CASE WHEN n = 0 THEN NULL
             WHEN 2 * (s % n) > n THEN CAST(s // n + 1 AS DOUBLE) / 100
             WHEN 2 * (s % n) = n AND (s // n) % 2 = 1 THEN CAST(s // n + 1 AS DOUBLE) / 100
             ELSE CAST(s // n AS DOUBLE) / 100 END AS Avg_Review,
        row_number() OVER (ORDER BY v DESC, customer_state ASC) AS rk
    FROM g
)
SELECT CAST(rk AS INTEGER) AS state_rank, customer_state, CAST(v AS BIGINT) AS Order_Volume, Avg_Review
FROM r WHERE rk <= 5
