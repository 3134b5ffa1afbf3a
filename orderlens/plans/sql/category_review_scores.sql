-- Mean review and negative share per category over reviewed orders.
SELECT product_category_name_english, CAST(count(*) AS BIGINT) AS Reviewed, avg(review_score) AS Avg_Review,
    100.0::DOUBLE * count(*) FILTER (WHERE Satisfaction_Label = 'Negative') / count(*) AS Negative_Pct
FROM order_fact WHERE product_category_name_english IS NOT NULL AND review_score IS NOT NULL
GROUP BY product_category_name_english
