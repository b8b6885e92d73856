-- Revenue per month from order values; item-less orders add 0.
WITH ov AS (SELECT order_id, SUM(price + freight_value) AS order_value FROM order_items GROUP BY order_id)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       CAST(COALESCE(SUM(ov.order_value), 0) AS DECIMAL(18,2)) AS revenue
FROM shop_orders o LEFT JOIN ov ON o.order_id = ov.order_id GROUP BY 1
