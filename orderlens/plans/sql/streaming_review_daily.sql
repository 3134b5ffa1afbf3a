-- Final per-day review volume, mean score and negatives.
SELECT CAST(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS review_date,
    CAST(count(*) AS BIGINT) AS Review_Count, avg(review_score) AS Avg_Score,
    CAST(count(*) FILTER (WHERE review_score <= 2) AS BIGINT) AS Negative_Count
FROM order_reviews
WHERE regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1
