-- Items per order in exact cents; means rounded half to even from exact sums.
WITH r AS (
    SELECT order_id, order_item_id,
        CAST(round(price * 100) AS BIGINT) AS p,
        CAST(round(freight_value * 100) AS BIGINT) AS f,
        CAST(round(price * 100) AS BIGINT) + CAST(round(freight_value * 100) AS BIGINT) AS rv
    FROM order_items WHERE order_id IS NOT NULL
),
q AS (
    SELECT *,
        CASE WHEN rv IS NULL OR rv = 0 THEN NULL
             WHEN 2 * ((f * 10000) % rv) > rv THEN (f * 10000) // rv + 1
             WHEN 2 * ((f * 10000) % rv) = rv AND ((f * 10000) // rv) % 2 = 1 THEN (f * 10000) // rv + 1
             ELSE (f * 10000) // rv END AS ratio_e4
    FROM r
),
s AS (
    SELECT order_id, coalesce(sum(rv), 0) AS rev_c, coalesce(sum(f), 0) AS fr_c, count(order_item_id) AS n_items,
        sum(p) AS ps, count(p) AS pn, sum(ratio_e4) AS qs, count(ratio_e4) AS qn
    FROM q GROUP BY order_id
)
SELECT order_id,
    CAST(rev_c AS DOUBLE) / 100 AS Total_Revenue,
    CAST(fr_c AS DOUBLE) / 100 AS Total_Freight,
    CAST(n_items AS BIGINT) AS Total_Items,
    CASE WHEN pn = 0 THEN NULL
         WHEN 2 * (ps % pn) > pn THEN CAST(ps // pn + 1 AS DOUBLE) / 100
         WHEN 2 * (ps % pn) = pn AND (ps // pn) % 2 = 1 THEN CAST(ps // pn + 1 AS DOUBLE) / 100
         ELSE CAST(ps // pn AS DOUBLE) / 100 END AS Avg_Item_Price,
    CASE WHEN qn = 0 THEN NULL
         WHEN 2 * (qs % qn) > qn THEN CAST(qs // qn + 1 AS DOUBLE) / 10000
         WHEN 2 * (qs % qn) = qn AND (qs // qn) % 2 = 1 THEN CAST(qs // qn + 1 AS DOUBLE) / 10000
         ELSE CAST(qs // qn AS DOUBLE) / 10000 END AS Freight_Ratio
FROM s
