-- Orders per customer state and share of orders with a known state.
WITH g AS (SELECT customer_state, count(*) AS c FROM order_fact WHERE customer_state IS NOT NULL GROUP BY customer_state)
SELECT customer_state, CAST(c AS BIGINT) AS Order_Count, 100.0::DOUBLE * c / sum(c) OVER () AS Share_Pct FROM g
