-- Share of buyers who have returned by each day after a first order, per category.
WITH o AS (
  SELECT o.order_id, c.customer_unique_id AS p, o.order_purchase_timestamp AS t,
         ROW_NUMBER() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS k
  FROM shop_orders o JOIN customers c USING (customer_id)
),
pair AS (
  SELECT p, MIN(order_id) FILTER (WHERE k = 1) AS order_id, MIN(t) FILTER (WHERE k = 1) AS a, MIN(t) FILTER (WHERE k = 2) AS b FROM o WHERE k <= 2 GROUP BY p
),
cat AS (
  SELECT order_id, product_category_name AS c, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY COUNT(*) DESC, product_category_name) AS r
  FROM order_items JOIN products USING (product_id) WHERE product_category_name IS NOT NULL GROUP BY order_id, product_category_name
),
timed AS (
  SELECT COALESCE(c, 'unknown') AS category, b IS NOT NULL AS back,
         CAST(floor((epoch_us(COALESCE(b, (SELECT MAX(order_purchase_timestamp) FROM shop_orders))) - epoch_us(a)) / 86400000000) AS BIGINT) AS day
  FROM pair LEFT JOIN (SELECT * FROM cat WHERE r = 1) USING (order_id)
),
daily AS (SELECT category, day, COUNT(*) AS n, COUNT(*) FILTER (WHERE back) AS returned FROM timed GROUP BY ALL),
risk AS (
  SELECT category, day, returned,
         SUM(n) OVER (PARTITION BY category ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS at_risk
  FROM daily
)
SELECT category, day, CAST(at_risk AS BIGINT) AS at_risk, CAST(returned AS BIGINT) AS returned,
       100 * (1 - product(1 - returned / at_risk) OVER (PARTITION BY category ORDER BY day)) AS returned_share
FROM risk WHERE returned > 0
