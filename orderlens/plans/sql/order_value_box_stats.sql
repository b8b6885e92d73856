-- Quartiles, whiskers and outlier counts of order value.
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
),
v AS (SELECT CAST(order_value AS DOUBLE) AS v FROM src WHERE order_value IS NOT NULL),
q AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM v)
SELECT CAST(COUNT(*) AS BIGINT) AS n, MAX(q1) AS q1, MAX(med) AS median, MAX(q3) AS q3, MAX(q3) - MAX(q1) AS iqr,
       MIN(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1)) AS BIGINT) AS low_outliers,
       CAST(COUNT(*) FILTER (WHERE v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS high_outliers
FROM v, q
