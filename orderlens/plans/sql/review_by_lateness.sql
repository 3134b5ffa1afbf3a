-- Mean review of late versus on-time orders.
SELECT CAST(Is_Late AS INTEGER) AS Is_Late, avg(review_score) AS Avg_Review_Score, CAST(count(*) AS BIGINT) AS "Count",
    CASE WHEN Is_Late = 0 THEN 'On-Time' WHEN Is_Late = 1 THEN 'Late' END AS Is_Late_Label
FROM order_fact WHERE review_score IS NOT NULL AND Is_Late IS NOT NULL
GROUP BY Is_Late
