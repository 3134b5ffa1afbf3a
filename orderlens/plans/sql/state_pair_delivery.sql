-- Delivery days and late rate per seller-state to customer-state lane.
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS Order_Count,
    avg(Total_Delivery_Days) AS Avg_Total_Delivery_Days,
    CASE WHEN count(Is_Late) = 0 THEN NULL ELSE 100.0::DOUBLE * count(*) FILTER (WHERE Is_Late = 1) / count(Is_Late) END AS Late_Rate
FROM order_fact WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
