-- Late orders, their share of all rows, and rows with known lateness.
SELECT CAST(count(*) FILTER (WHERE Is_Late = 1) AS BIGINT) AS late_count,
    CASE WHEN count(*) = 0 THEN NULL ELSE 100.0::DOUBLE * count(*) FILTER (WHERE Is_Late = 1) / count(*) END AS late_pct,
    CAST(count(Is_Late) AS BIGINT) AS known_count
FROM order_fact
