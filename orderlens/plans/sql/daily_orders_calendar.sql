-- Retained orders per purchase day over the calendar, zero-filled.
WITH cal AS (
    SELECT CAST(d AS DATE) AS "Date", dayname(d) AS Day_Name, CAST(isodow(d) >= 6 AS INTEGER) AS Is_Weekend,
        CAST(CAST(d AS DATE) = last_day(CAST(d AS DATE)) AS INTEGER) AS Is_Month_End
    FROM generate_series(TIMESTAMP '2016-09-01', TIMESTAMP '2018-10-31', INTERVAL 1 DAY) AS g(d)
),
o AS (
    SELECT CAST(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
    FROM order_headers
    WHERE (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
      AND regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
),
n AS (SELECT day, count(*) AS c FROM o WHERE day IS NOT NULL GROUP BY day)
SELECT cal."Date", cal.Day_Name, cal.Is_Weekend, cal.Is_Month_End, CAST(coalesce(n.c, 0) AS BIGINT) AS Order_Count
FROM cal LEFT JOIN n ON n.day = cal."Date"
