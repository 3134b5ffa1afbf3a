-- Orders approved before purchase.
SELECT CAST(count(*) FILTER (WHERE Days_To_Ship < 0) AS BIGINT) AS negative_count FROM order_fact
