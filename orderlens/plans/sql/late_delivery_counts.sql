-- Orders and share delivered late versus not.
WITH f AS (SELECT COALESCE(order_delivered_customer_date > order_estimated_delivery_date, FALSE) AS late_delivery FROM shop_orders)
SELECT late_delivery, CAST(COUNT(*) AS BIGINT) AS order_count,
       round_even(CAST(100 AS DOUBLE) * COUNT(*) / (SELECT COUNT(*) FROM f), 2) AS percentage
FROM f GROUP BY late_delivery
