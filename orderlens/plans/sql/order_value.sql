-- Price plus freight per order with item rows.
SELECT order_id, CAST(SUM(price + freight_value) AS DECIMAL(18,2)) AS order_value
FROM order_items
GROUP BY order_id
