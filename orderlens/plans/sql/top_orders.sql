-- The ten orders with the highest value, nulls last.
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
SELECT order_id, customer_unique_id, order_purchase_timestamp, order_status, order_value
FROM src ORDER BY order_value DESC NULLS LAST, order_id LIMIT 10
