-- Orders taking more than thirty days from purchase to approval.
SELECT CAST(count(*) FILTER (WHERE Days_To_Ship > 30) AS BIGINT) AS outlier_count,
    CASE WHEN count(*) = 0 THEN NULL ELSE 100.0::DOUBLE * count(*) FILTER (WHERE Days_To_Ship > 30) / count(*) END AS outlier_pct
FROM order_fact
