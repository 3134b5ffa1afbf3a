-- The calendar over every whole month with a valid purchase time.
SELECT CAST(d AS DATE) AS "Date",
    CAST(year(d) AS INTEGER) AS "Year", CAST(month(d) AS INTEGER) AS Month_Num, monthname(d) AS Month_Name,
    CAST(quarter(d) AS INTEGER) AS "Quarter", 'Q' || quarter(d) || ' ' || year(d) AS Quarter_Label,
    CAST(weekofyear(d) AS INTEGER) AS Week_Num, dayname(d) AS Day_Name, CAST(day(d) AS INTEGER) AS Day_Num,
    CAST(isodow(d) >= 6 AS INTEGER) AS Is_Weekend, CAST(day(d) = 1 AS INTEGER) AS Is_Month_Start,
    CAST(CAST(d AS DATE) = last_day(CAST(d AS DATE)) AS INTEGER) AS Is_Month_End
FROM (
    SELECT date_trunc('month', min(p)) AS lo, CAST(last_day(max(p)) AS TIMESTAMP) AS hi
    FROM (SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                      THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS p
          FROM order_headers)
) AS b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
