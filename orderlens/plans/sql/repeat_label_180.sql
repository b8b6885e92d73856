-- Second order within 180 whole days of the first, for persons observed 180 days.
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
