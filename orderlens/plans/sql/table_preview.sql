-- The first 500 orders by order id.
SELECT * FROM shop_orders ORDER BY order_id LIMIT 500
