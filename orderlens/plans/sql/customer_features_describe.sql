-- Count, mean, spread, extremes and quartiles of the four person features.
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
SELECT 'total_orders' AS column_name, CAST(COUNT(total_orders) AS BIGINT) AS count, AVG(CAST(total_orders AS DOUBLE)) AS mean,
       CASE WHEN COUNT(total_orders) >= 2 THEN stddev_samp(CAST(total_orders AS DOUBLE)) END AS std, CAST(MIN(total_orders) AS DOUBLE) AS min,
       quantile_cont(CAST(total_orders AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(total_orders AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(total_orders AS DOUBLE), 0.75) AS q75, CAST(MAX(total_orders) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'total_spent' AS column_name, CAST(COUNT(total_spent) AS BIGINT) AS count, AVG(CAST(total_spent AS DOUBLE)) AS mean,
       CASE WHEN COUNT(total_spent) >= 2 THEN stddev_samp(CAST(total_spent AS DOUBLE)) END AS std, CAST(MIN(total_spent) AS DOUBLE) AS min,
       quantile_cont(CAST(total_spent AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(total_spent AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(total_spent AS DOUBLE), 0.75) AS q75, CAST(MAX(total_spent) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'average_order_value' AS column_name, CAST(COUNT(average_order_value) AS BIGINT) AS count, AVG(CAST(average_order_value AS DOUBLE)) AS mean,
       CASE WHEN COUNT(average_order_value) >= 2 THEN stddev_samp(CAST(average_order_value AS DOUBLE)) END AS std, CAST(MIN(average_order_value) AS DOUBLE) AS min,
       quantile_cont(CAST(average_order_value AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(average_order_value AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(average_order_value AS DOUBLE), 0.75) AS q75, CAST(MAX(average_order_value) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'recency_days' AS column_name, CAST(COUNT(recency_days) AS BIGINT) AS count, AVG(CAST(recency_days AS DOUBLE)) AS mean,
       CASE WHEN COUNT(recency_days) >= 2 THEN stddev_samp(CAST(recency_days AS DOUBLE)) END AS std, CAST(MIN(recency_days) AS DOUBLE) AS min,
       quantile_cont(CAST(recency_days AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(recency_days AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(recency_days AS DOUBLE), 0.75) AS q75, CAST(MAX(recency_days) AS DOUBLE) AS max FROM src
