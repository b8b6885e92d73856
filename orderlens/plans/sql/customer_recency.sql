-- Each person's last purchase and whole days from it to the latest purchase overall.
WITH ref AS (SELECT MAX(order_purchase_timestamp) AS ref FROM shop_orders)
SELECT c.customer_unique_id,
       MAX(o.order_purchase_timestamp) AS last_purchase_date,
       CAST(floor((epoch_us(MAX(ref.ref)) - epoch_us(MAX(o.order_purchase_timestamp))) / 86400000000.0) AS BIGINT) AS recency_days
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id, ref
GROUP BY c.customer_unique_id
