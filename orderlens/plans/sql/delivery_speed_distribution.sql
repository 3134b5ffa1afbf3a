-- Orders per delivery speed bucket in fixed order, zero-filled, share at 1 dp of the four.
WITH b(bucket_order, Bucket) AS (VALUES (1, 'Fast'), (2, 'Normal'), (3, 'Slow'), (4, 'Very Slow')),
c AS (SELECT Delivery_Speed_Bucket AS Bucket, count(*) AS n FROM order_fact GROUP BY Delivery_Speed_Bucket),
j AS (SELECT b.bucket_order, b.Bucket, coalesce(c.n, 0) AS n FROM b LEFT JOIN c ON c.Bucket = b.Bucket),
t AS (SELECT *, sum(n) OVER () AS total FROM j)
SELECT CAST(bucket_order AS INTEGER) AS bucket_order, Bucket, CAST(n AS BIGINT) AS "Count",
    CASE WHEN total = 0 THEN NULL
         WHEN 2 * ((n * 1000) % total) > total THEN CAST((n * 1000) // total + 1 AS DOUBLE) / 10
         WHEN 2 * ((n * 1000) % total) = total AND ((n * 1000) // total) % 2 = 1 THEN CAST((n * 1000) // total + 1 AS DOUBLE) / 10
         ELSE CAST((n * 1000) // total AS DOUBLE) / 10 END AS Pct
FROM t
