-- Orders and mean item revenue per dominant payment type, most used first.
WITH g AS (
    SELECT payment_type, count(*) AS c, sum(CAST(round(Total_Revenue * 100) AS BIGINT)) AS s, count(Total_Revenue) AS n
    FROM order_fact WHERE payment_type IS NOT NULL GROUP BY payment_type
)
SELECT CAST(row_number() OVER (ORDER BY c DESC, payment_type ASC) AS INTEGER) AS type_rank, payment_type,
    CAST(c AS BIGINT) AS Order_Count,
    CASE WHEN n = 0 THEN NULL
         WHEN 2 * (s % n) > n THEN CAST(s // n + 1 AS DOUBLE) / 100
         WHEN 2 * (s % n) = n AND (s // n) % 2 = 1 THEN CAST(s // n + 1 AS DOUBLE) / 100
         ELSE CAST(s // n AS DOUBLE) / 100 END AS Avg_Revenue
FROM g
