-- Per first-item seller: orders, revenue, late rate, mean review, mean days to ship.
SELECT seller_id, CAST(count(*) AS BIGINT) AS Order_Count,
    CAST(coalesce(sum(CAST(round(Total_Revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS Total_Revenue,
    CASE WHEN count(Is_Late) = 0 THEN NULL ELSE 100.0::DOUBLE * count(*) FILTER (WHERE Is_Late = 1) / count(Is_Late) END AS Late_Rate,
    avg(review_score) AS Avg_Review, avg(Days_To_Ship) AS Avg_Days_To_Ship
FROM order_fact WHERE seller_id IS NOT NULL GROUP BY seller_id
