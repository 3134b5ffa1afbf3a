-- Sample Pearson correlation of review score and lateness over complete pairs.
WITH p AS (SELECT CAST(review_score AS DOUBLE) AS x, CAST(Is_Late AS DOUBLE) AS y FROM order_fact
           WHERE review_score IS NOT NULL AND Is_Late IS NOT NULL)
SELECT CASE WHEN count(*) < 2 OR var_samp(x) = 0 OR var_samp(y) = 0 THEN NULL ELSE corr(x, y) END AS pearson_r,
       CAST(count(*) AS BIGINT) AS n_pairs
FROM p
