-- Revenue, cancellations, late dispatch and reviews per seller.
WITH s AS (
  SELECT seller_id, order_id, SUM(price + freight_value) AS v, MAX(shipping_limit_date) AS lim FROM order_items GROUP BY ALL
),
r AS (SELECT order_id, AVG(review_score) AS score FROM reviews GROUP BY order_id),
per AS (
  SELECT s.seller_id, any_value(x.seller_state) AS seller_state, COUNT(*) AS orders, SUM(v) AS revenue,
         100 * AVG(CASE WHEN o.order_id IS NOT NULL THEN CAST(o.order_status = 'canceled' AS INT) END) AS canceled_rate,
         100 * AVG(CASE WHEN o.order_delivered_carrier_date IS NOT NULL
                        THEN CAST(o.order_delivered_carrier_date > lim AS INT) END) AS late_dispatch_rate,
         AVG(r.score) AS avg_review
  FROM s LEFT JOIN shop_orders o USING (order_id) LEFT JOIN r USING (order_id) LEFT JOIN sellers x ON x.seller_id = s.seller_id
  GROUP BY s.seller_id
)
SELECT seller_id, seller_state, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CASE WHEN seller_state IS NOT NULL
            THEN 100 * CAST(revenue AS DOUBLE) / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY seller_state) AS DOUBLE), 0) END AS state_share,
       canceled_rate, late_dispatch_rate, avg_review
FROM per
