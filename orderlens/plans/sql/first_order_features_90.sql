-- First-order features of the 90-day repeat cohort, medians and defaults filled, categories collapsed.
WITH cohort AS (
WITH seq AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts,
         ROW_NUMBER() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS rk
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
),
ref AS (SELECT MAX(order_purchase_timestamp) AS ref FROM shop_orders),
p AS (
  SELECT customer_unique_id,
         MAX(CASE WHEN rk = 1 THEN order_id END) AS first_order_id,
         MAX(CASE WHEN rk = 1 THEN ts END) AS first_order_date,
         MAX(CASE WHEN rk = 2 THEN ts END) AS second_ts
  FROM seq WHERE rk <= 2 GROUP BY customer_unique_id
)
SELECT customer_unique_id, first_order_id, first_order_date,
       CAST(CASE WHEN second_ts IS NOT NULL
                  AND floor((epoch_us(second_ts) - epoch_us(first_order_date)) / 86400000000.0) <= 90
                 THEN 1 ELSE 0 END AS INTEGER) AS repeat_within_90
FROM p, ref
WHERE epoch_us(ref.ref) - epoch_us(first_order_date) >= 90 * 86400000000
),
ov AS (SELECT order_id, CAST(SUM(price + freight_value) AS DECIMAL(18,2)) AS order_value FROM order_items GROUP BY 1),
rv AS (SELECT order_id, CAST(SUM(review_score) AS DOUBLE) / COUNT(review_score) AS review_score FROM reviews GROUP BY 1),
pt AS (
  SELECT order_id,
         arg_min(payment_type, payment_sequential) FILTER (WHERE payment_type IS NOT NULL) AS payment_type,
         arg_min(payment_installments, payment_sequential) FILTER (WHERE payment_installments IS NOT NULL) AS payment_installments
  FROM payments GROUP BY 1
),
it AS (
  SELECT order_id, CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_price,
         CAST(SUM(freight_value) AS DOUBLE) / COUNT(freight_value) AS avg_freight, CAST(COUNT(*) AS BIGINT) AS n_items
  FROM order_items GROUP BY 1
),
cc AS (
  SELECT i.order_id, p.product_category_name AS cat, COUNT(*) AS n
  FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id GROUP BY 1, 2
),
mc AS (
  SELECT order_id,
         COALESCE(MAX(CASE WHEN rk = 1 AND cat IS NOT NULL THEN cat END), 'unknown') AS category
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY cat IS NULL, n DESC, cat) AS rk FROM cc)
  GROUP BY 1
),
wide AS (
  SELECT c.customer_unique_id, c.first_order_id, c.first_order_date, c.repeat_within_90,
         CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS DOUBLE) AS delivery_days,
         CAST(COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) AS INTEGER) AS late_delivery,
         CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0) AS DOUBLE) AS delivery_difference_days,
         (epoch_us(o.order_approved_at) - epoch_us(o.order_purchase_timestamp)) / 3600000000.0 AS approval_time_hours,
         ov.order_value, rv.review_score, pt.payment_type, pt.payment_installments,
         it.avg_price, it.avg_freight, it.n_items, mc.category,
         CAST(month(c.first_order_date) AS INTEGER) AS purchase_month,
         CAST(isodow(c.first_order_date) - 1 AS INTEGER) AS purchase_dayofweek
  FROM cohort c
  JOIN shop_orders o ON o.order_id = c.first_order_id
  LEFT JOIN ov ON ov.order_id = c.first_order_id
  LEFT JOIN rv ON rv.order_id = c.first_order_id
  LEFT JOIN pt ON pt.order_id = c.first_order_id
  LEFT JOIN it ON it.order_id = c.first_order_id
  LEFT JOIN mc ON mc.order_id = c.first_order_id
),
med AS (
  SELECT quantile_cont(review_score, 0.5) AS m_review, quantile_cont(delivery_days, 0.5) AS m_days,
         quantile_cont(delivery_difference_days, 0.5) AS m_diff, quantile_cont(approval_time_hours, 0.5) AS m_hours,
         quantile_cont(avg_price, 0.5) AS m_price, quantile_cont(avg_freight, 0.5) AS m_freight
  FROM wide
),
top AS (SELECT category FROM wide WHERE category IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, category LIMIT 10)
SELECT w.customer_unique_id, w.first_order_id, w.first_order_date, w.repeat_within_90,
       COALESCE(w.delivery_days, m.m_days) AS delivery_days, w.late_delivery,
       COALESCE(w.delivery_difference_days, m.m_diff) AS delivery_difference_days,
       COALESCE(w.approval_time_hours, m.m_hours) AS approval_time_hours,
       w.order_value, COALESCE(w.review_score, m.m_review) AS review_score,
       COALESCE(w.payment_type, 'unknown') AS payment_type,
       CAST(COALESCE(w.payment_installments, 1) AS INTEGER) AS payment_installments,
       COALESCE(w.avg_price, m.m_price) AS avg_price, COALESCE(w.avg_freight, m.m_freight) AS avg_freight,
       w.n_items,
       CASE WHEN w.category IN (SELECT category FROM top) THEN w.category ELSE 'other' END AS category,
       w.purchase_month, w.purchase_dayofweek
FROM wide w, med m
