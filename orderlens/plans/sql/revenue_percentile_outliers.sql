-- Orders strictly above the interpolated 99th percentile of revenue.
WITH q AS (SELECT quantile_cont(Total_Revenue, 0.99) AS threshold FROM order_fact)
SELECT max(q.threshold) AS threshold,
    CAST(count(*) FILTER (WHERE Total_Revenue > q.threshold) AS BIGINT) AS outlier_count,
    CASE WHEN count(*) = 0 THEN NULL
         ELSE 100.0::DOUBLE * count(*) FILTER (WHERE Total_Revenue > q.threshold) / count(*) END AS outlier_pct
FROM order_fact, q
