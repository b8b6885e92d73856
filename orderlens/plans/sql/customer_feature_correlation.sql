-- Pearson correlation of every ordered pair of the four person features.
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
SELECT 'total_orders' AS column_a, 'total_orders' AS column_b, CASE WHEN var_pop(CAST(total_orders AS DOUBLE)) > 0 AND var_pop(CAST(total_orders AS DOUBLE)) > 0 THEN corr(CAST(total_orders AS DOUBLE), CAST(total_orders AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'total_orders' AS column_a, 'total_spent' AS column_b, CASE WHEN var_pop(CAST(total_orders AS DOUBLE)) > 0 AND var_pop(CAST(total_spent AS DOUBLE)) > 0 THEN corr(CAST(total_orders AS DOUBLE), CAST(total_spent AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'total_orders' AS column_a, 'average_order_value' AS column_b, CASE WHEN var_pop(CAST(total_orders AS DOUBLE)) > 0 AND var_pop(CAST(average_order_value AS DOUBLE)) > 0 THEN corr(CAST(total_orders AS DOUBLE), CAST(average_order_value AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'total_orders' AS column_a, 'recency_days' AS column_b, CASE WHEN var_pop(CAST(total_orders AS DOUBLE)) > 0 AND var_pop(CAST(recency_days AS DOUBLE)) > 0 THEN corr(CAST(total_orders AS DOUBLE), CAST(recency_days AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'total_spent' AS column_a, 'total_orders' AS column_b, CASE WHEN var_pop(CAST(total_spent AS DOUBLE)) > 0 AND var_pop(CAST(total_orders AS DOUBLE)) > 0 THEN corr(CAST(total_spent AS DOUBLE), CAST(total_orders AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'total_spent' AS column_a, 'total_spent' AS column_b, CASE WHEN var_pop(CAST(total_spent AS DOUBLE)) > 0 AND var_pop(CAST(total_spent AS DOUBLE)) > 0 THEN corr(CAST(total_spent AS DOUBLE), CAST(total_spent AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'total_spent' AS column_a, 'average_order_value' AS column_b, CASE WHEN var_pop(CAST(total_spent AS DOUBLE)) > 0 AND var_pop(CAST(average_order_value AS DOUBLE)) > 0 THEN corr(CAST(total_spent AS DOUBLE), CAST(average_order_value AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'total_spent' AS column_a, 'recency_days' AS column_b, CASE WHEN var_pop(CAST(total_spent AS DOUBLE)) > 0 AND var_pop(CAST(recency_days AS DOUBLE)) > 0 THEN corr(CAST(total_spent AS DOUBLE), CAST(recency_days AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'average_order_value' AS column_a, 'total_orders' AS column_b, CASE WHEN var_pop(CAST(average_order_value AS DOUBLE)) > 0 AND var_pop(CAST(total_orders AS DOUBLE)) > 0 THEN corr(CAST(average_order_value AS DOUBLE), CAST(total_orders AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'average_order_value' AS column_a, 'total_spent' AS column_b, CASE WHEN var_pop(CAST(average_order_value AS DOUBLE)) > 0 AND var_pop(CAST(total_spent AS DOUBLE)) > 0 THEN corr(CAST(average_order_value AS DOUBLE), CAST(total_spent AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'average_order_value' AS column_a, 'average_order_value' AS column_b, CASE WHEN var_pop(CAST(average_order_value AS DOUBLE)) > 0 AND var_pop(CAST(average_order_value AS DOUBLE)) > 0 THEN corr(CAST(average_order_value AS DOUBLE), CAST(average_order_value AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'average_order_value' AS column_a, 'recency_days' AS column_b, CASE WHEN var_pop(CAST(average_order_value AS DOUBLE)) > 0 AND var_pop(CAST(recency_days AS DOUBLE)) > 0 THEN corr(CAST(average_order_value AS DOUBLE), CAST(recency_days AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'recency_days' AS column_a, 'total_orders' AS column_b, CASE WHEN var_pop(CAST(recency_days AS DOUBLE)) > 0 AND var_pop(CAST(total_orders AS DOUBLE)) > 0 THEN corr(CAST(recency_days AS DOUBLE), CAST(total_orders AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'recency_days' AS column_a, 'total_spent' AS column_b, CASE WHEN var_pop(CAST(recency_days AS DOUBLE)) > 0 AND var_pop(CAST(total_spent AS DOUBLE)) > 0 THEN corr(CAST(recency_days AS DOUBLE), CAST(total_spent AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'recency_days' AS column_a, 'average_order_value' AS column_b, CASE WHEN var_pop(CAST(recency_days AS DOUBLE)) > 0 AND var_pop(CAST(average_order_value AS DOUBLE)) > 0 THEN corr(CAST(recency_days AS DOUBLE), CAST(average_order_value AS DOUBLE)) END AS correlation FROM src
UNION ALL
SELECT 'recency_days' AS column_a, 'recency_days' AS column_b, CASE WHEN var_pop(CAST(recency_days AS DOUBLE)) > 0 AND var_pop(CAST(recency_days AS DOUBLE)) > 0 THEN corr(CAST(recency_days AS DOUBLE), CAST(recency_days AS DOUBLE)) END AS correlation FROM src
