-- Revenue and item rows per month over (order, item) pairs.
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       CAST(SUM(i.price + i.freight_value) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS item_rows
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id GROUP BY 1
