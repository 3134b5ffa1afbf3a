-- Score of each order's newest review; null dates lose, ties go to the higher score.
SELECT order_id, review_score,
    CASE WHEN review_score <= 2 THEN 'Negative' WHEN review_score = 3 THEN 'Neutral'
         WHEN review_score >= 4 THEN 'Positive' END AS Satisfaction_Label
FROM (
    SELECT order_id, CAST(review_score AS INTEGER) AS review_score,
        row_number() OVER (PARTITION BY order_id ORDER BY
            CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END DESC NULLS LAST,
            review_score DESC NULLS LAST) AS rn
    FROM order_reviews WHERE order_id IS NOT NULL)
WHERE rn = 1
