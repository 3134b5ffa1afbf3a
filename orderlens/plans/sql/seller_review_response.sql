-- Per first-item seller: review rows, answered share, mean answer delay in hours, mean score.
WITH r AS (
    SELECT order_id, review_score,
        epoch(CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END)
      - epoch(CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END) AS s
    FROM order_reviews WHERE order_id IS NOT NULL
),
fs AS (
    SELECT order_id, seller_id FROM (
        SELECT order_id, seller_id, row_number() OVER (PARTITION BY order_id
            ORDER BY order_item_id ASC NULLS LAST, seller_id ASC) AS rn
        FROM order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL) WHERE rn = 1
)
SELECT fs.seller_id, CAST(count(*) AS BIGINT) AS Reviews, CAST(count(r.s) AS BIGINT) AS Answered,
    100.0::DOUBLE * count(r.s) / count(*) AS Answered_Pct, avg(r.s) / 3600.0 AS Avg_Answer_Hours,
    avg(r.review_score) AS Avg_Score
FROM r JOIN fs ON fs.order_id = r.order_id
GROUP BY fs.seller_id
