-- Count, mean, spread, extremes and quartiles of order timings and value.
WITH src AS (
WITH ov AS (
  SELECT order_id, CAST(SUM(price + freight_value) AS DECIMAL(18,2)) AS order_value
  FROM order_items GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date,
       CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS delivery_days,
       (epoch_us(o.order_approved_at) - epoch_us(o.order_purchase_timestamp)) / 3600000000.0 AS approval_time_hours,
       COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) AS late_delivery,
       CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0) AS BIGINT) AS delivery_difference_days,
       c.customer_unique_id,
       ov.order_value
FROM shop_orders o
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN ov ON o.order_id = ov.order_id
)
SELECT 'delivery_days' AS column_name, CAST(COUNT(delivery_days) AS BIGINT) AS count, AVG(CAST(delivery_days AS DOUBLE)) AS mean,
       CASE WHEN COUNT(delivery_days) >= 2 THEN stddev_samp(CAST(delivery_days AS DOUBLE)) END AS std, CAST(MIN(delivery_days) AS DOUBLE) AS min,
       quantile_cont(CAST(delivery_days AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(delivery_days AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(delivery_days AS DOUBLE), 0.75) AS q75, CAST(MAX(delivery_days) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'approval_time_hours' AS column_name, CAST(COUNT(approval_time_hours) AS BIGINT) AS count, AVG(CAST(approval_time_hours AS DOUBLE)) AS mean,
       CASE WHEN COUNT(approval_time_hours) >= 2 THEN stddev_samp(CAST(approval_time_hours AS DOUBLE)) END AS std, CAST(MIN(approval_time_hours) AS DOUBLE) AS min,
       quantile_cont(CAST(approval_time_hours AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(approval_time_hours AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(approval_time_hours AS DOUBLE), 0.75) AS q75, CAST(MAX(approval_time_hours) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'delivery_difference_days' AS column_name, CAST(COUNT(delivery_difference_days) AS BIGINT) AS count, AVG(CAST(delivery_difference_days AS DOUBLE)) AS mean,
       CASE WHEN COUNT(delivery_difference_days) >= 2 THEN stddev_samp(CAST(delivery_difference_days AS DOUBLE)) END AS std, CAST(MIN(delivery_difference_days) AS DOUBLE) AS min,
       quantile_cont(CAST(delivery_difference_days AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(delivery_difference_days AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(delivery_difference_days AS DOUBLE), 0.75) AS q75, CAST(MAX(delivery_difference_days) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'order_value' AS column_name, CAST(COUNT(order_value) AS BIGINT) AS count, AVG(CAST(order_value AS DOUBLE)) AS mean,
       CASE WHEN COUNT(order_value) >= 2 THEN stddev_samp(CAST(order_value AS DOUBLE)) END AS std, CAST(MIN(order_value) AS DOUBLE) AS min,
       quantile_cont(CAST(order_value AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(order_value AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(order_value AS DOUBLE), 0.75) AS q75, CAST(MAX(order_value) AS DOUBLE) AS max FROM src
