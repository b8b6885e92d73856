-- First-order features of the 180-day repeat cohort, every gap filled with the column's median.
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
SELECT customer_unique_id, first_order_id AS order_id, first_order_date,
       CAST(CASE WHEN second_ts IS NOT NULL
                  AND floor((epoch_us(second_ts) - epoch_us(first_order_date)) / 86400000000.0) <= 180
                 THEN 1 ELSE 0 END AS INTEGER) AS repeat_purchase_180d
FROM p, ref
WHERE epoch_us(ref.ref) - epoch_us(first_order_date) >= 180 * 86400000000
),
ov AS (SELECT order_id, SUM(price + freight_value) AS order_value FROM order_items GROUP BY 1),
fr AS (SELECT order_id, arg_min(review_score, (review_creation_date, review_id)) FILTER (WHERE review_score IS NOT NULL) AS score FROM reviews GROUP BY 1),
mi AS (SELECT order_id, MAX(payment_installments) AS inst FROM payments GROUP BY 1),
wide AS (
  SELECT c.customer_unique_id, c.order_id,
         CAST(ov.order_value AS DOUBLE) AS first_order_value,
         CAST(floor((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS DOUBLE) AS first_delivery_days,
         CAST(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1.0 ELSE 0.0 END AS DOUBLE) AS first_late_delivery,
         (epoch_us(o.order_approved_at) - epoch_us(o.order_purchase_timestamp)) / 3600000000.0 AS first_approval_time_hours,
         CAST(fr.score AS DOUBLE) AS first_review_score,
         CAST(mi.inst AS DOUBLE) AS first_payment_installments,
         CAST(month(c.first_order_date) AS INTEGER) AS first_order_month,
         CAST(isodow(c.first_order_date) - 1 AS INTEGER) AS first_order_dow,
         c.repeat_purchase_180d
  FROM cohort c JOIN shop_orders o ON o.order_id = c.order_id
  LEFT JOIN ov ON ov.order_id = c.order_id LEFT JOIN fr ON fr.order_id = c.order_id
  LEFT JOIN mi ON mi.order_id = c.order_id
),
med AS (
  SELECT quantile_cont(first_order_value, 0.5) AS a, quantile_cont(first_delivery_days, 0.5) AS b,
         quantile_cont(first_late_delivery, 0.5) AS c, quantile_cont(first_approval_time_hours, 0.5) AS d,
         quantile_cont(first_review_score, 0.5) AS e, quantile_cont(first_payment_installments, 0.5) AS f
  FROM wide
)
SELECT customer_unique_id, order_id,
       COALESCE(first_order_value, a) AS first_order_value, COALESCE(first_delivery_days, b) AS first_delivery_days,
       COALESCE(first_late_delivery, c) AS first_late_delivery,
       COALESCE(first_approval_time_hours, d) AS first_approval_time_hours,
       COALESCE(first_review_score, e) AS first_review_score,
       COALESCE(first_payment_installments, f) AS first_payment_installments,
       first_order_month, first_order_dow, repeat_purchase_180d
FROM wide, med
