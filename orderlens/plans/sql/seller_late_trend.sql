-- Per first-item seller and purchase quarter: late rate and change from the previous quarter.
WITH q AS (
    SELECT seller_id, Purchase_Year, Purchase_Quarter, CAST(count(*) AS BIGINT) AS Order_Count,
        CASE WHEN count(Is_Late) = 0 THEN NULL
             ELSE 100.0::DOUBLE * count(*) FILTER (WHERE Is_Late = 1) / count(Is_Late) END AS Late_Rate
    FROM order_fact
    WHERE seller_id IS NOT NULL AND Purchase_Year IS NOT NULL AND Purchase_Quarter IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT seller_id, printf('%d-Q%d', Purchase_Year, Purchase_Quarter) AS Quarter, Order_Count, Late_Rate,
    Late_Rate - lag(Late_Rate) OVER (PARTITION BY seller_id ORDER BY Purchase_Year, Purchase_Quarter) AS Late_Rate_Change
FROM q
