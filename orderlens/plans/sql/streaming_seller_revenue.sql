-- Final item rows and exact revenue per seller and shipping-limit day.
SELECT seller_id, CAST(try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS ship_day,
    CAST(count(*) AS BIGINT) AS Item_Rows,
    CAST(coalesce(sum(CAST(round(price * 100) AS BIGINT) + CAST(round(freight_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS Revenue
FROM order_items
WHERE seller_id IS NOT NULL
  AND regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
