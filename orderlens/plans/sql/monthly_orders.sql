-- Orders per calendar month.
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS total_orders
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
