-- On-time percent among rows whose lateness is known.
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE Is_Late = 0) / count(*) END AS OnTime_Rate,
       CAST(count(*) AS BIGINT) AS known_count
FROM order_fact WHERE Is_Late IS NOT NULL
