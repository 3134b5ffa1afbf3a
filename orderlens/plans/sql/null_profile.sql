-- Null count, share (2 dp, half to even) and severity per fact column.
WITH c AS (SELECT count(*) - count(COLUMNS(*)) FROM order_fact),
n AS (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE Null_Count),
t AS (SELECT count(*) AS rows FROM order_fact),
p AS (
    SELECT regexp_replace(column_name, '^.*\((.*)\)$', '\1') AS column_name, CAST(Null_Count AS BIGINT) AS Null_Count,
        CASE WHEN rows = 0 THEN NULL
             WHEN 2 * ((Null_Count * 10000) % rows) > rows THEN CAST((Null_Count * 10000) // rows + 1 AS DOUBLE) / 100
             WHEN 2 * ((Null_Count * 10000) % rows) = rows AND ((Null_Count * 10000) // rows) % 2 = 1 THEN CAST((Null_Count * 10000) // rows + 1 AS DOUBLE) / 100
             ELSE CAST((Null_Count * 10000) // rows AS DOUBLE) / 100 END AS Null_Pct
    FROM n, t
)
SELECT column_name, Null_Count, Null_Pct,
    CASE WHEN Null_Pct > 5.0 THEN 'high' WHEN Null_Pct > 0 THEN 'low' ELSE 'clean' END AS Severity
FROM p
