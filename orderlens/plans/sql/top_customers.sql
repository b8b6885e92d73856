-- The ten persons with the highest total spend.
WITH src AS (
WITH ov AS (
  SELECT order_id, CAST(SUM(price + freight_value) AS DECIMAL(18,2)) AS order_value
  FROM order_items GROUP BY order_id
),
ref AS (SELECT MAX(order_purchase_timestamp) AS ref FROM shop_orders),
f AS (
  SELECT c.customer_unique_id, o.order_purchase_timestamp, ov.order_value
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN ov ON o.order_id = ov.order_id
)
SELECT customer_unique_id,
       CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(order_value), 0) AS DECIMAL(18,2)) AS total_spent,
       CAST(CAST(COALESCE(SUM(order_value), 0) AS DECIMAL(18,2)) AS DOUBLE) / COUNT(*) AS average_order_value,
       MAX(order_purchase_timestamp) AS last_purchase_date,
       CAST(floor((epoch_us(MAX(ref.ref)) - epoch_us(MAX(order_purchase_timestamp))) / 86400000000.0) AS BIGINT) AS recency_days
FROM f, ref
GROUP BY customer_unique_id
)
SELECT customer_unique_id, total_orders, total_spent, average_order_value, recency_days
FROM src ORDER BY total_spent DESC, customer_unique_id LIMIT 10
