-- Orders and share per status.
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS order_count,
       round_even(CAST(100 AS DOUBLE) * COUNT(*) / (SELECT COUNT(order_status) FROM shop_orders), 2) AS percentage
FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status
