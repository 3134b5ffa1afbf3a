-- Ten fastest and ten slowest seller states by mean days to approval, rounded then ranked.
WITH g AS (
    SELECT seller_state, sum(Days_To_Ship) * 100 AS s, count(*) AS n
    FROM order_fact WHERE seller_state IS NOT NULL AND Days_To_Ship IS NOT NULL GROUP BY seller_state
),
m AS (
    SELECT seller_state,
        CASE WHEN 2 * (s - n * floor(s / n)) > n THEN CAST(floor(s / n) + 1 AS DOUBLE) / 100
             WHEN 2 * (s - n * floor(s / n)) = n AND CAST(floor(s / n) AS BIGINT) % 2 <> 0 THEN CAST(floor(s / n) + 1 AS DOUBLE) / 100
             ELSE CAST(floor(s / n) AS DOUBLE) / 100 END AS Avg_Days_To_Ship
    FROM g
),
f AS (SELECT 'fastest' AS list, row_number() OVER (ORDER BY Avg_Days_To_Ship ASC, seller_state ASC) AS rk, seller_state, Avg_Days_To_Ship FROM m),
s AS (SELECT 'slowest' AS list, row_number() OVER (ORDER BY Avg_Days_To_Ship DESC, seller_state ASC) AS rk, seller_state, Avg_Days_To_Ship FROM m)
SELECT list, CAST(rk AS INTEGER) AS list_rank, seller_state, Avg_Days_To_Ship FROM f WHERE rk <= 10
UNION ALL
SELECT list, CAST(rk AS INTEGER) AS list_rank, seller_state, Avg_Days_To_Ship FROM s WHERE rk <= 10
