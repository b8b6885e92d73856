-- Returning persons and revenue of each month's new customers in every month that follows.
WITH ov AS (SELECT order_id, SUM(price + freight_value) AS v FROM order_items GROUP BY order_id),
o AS (
  SELECT c.customer_unique_id AS p, date_trunc('month', o.order_purchase_timestamp) AS m, ov.v
  FROM shop_orders o JOIN customers c USING (customer_id) LEFT JOIN ov ON ov.order_id = o.order_id
),
f AS (SELECT p, MIN(m) AS cohort FROM o GROUP BY p),
size AS (SELECT cohort, COUNT(*) AS n FROM f GROUP BY cohort),
grid AS (
  SELECT cohort, n, UNNEST(range(0, date_diff('month', cohort, (SELECT MAX(order_purchase_timestamp) FROM shop_orders)) + 1)) AS k
  FROM size
),
act AS (
  SELECT f.cohort, date_diff('month', f.cohort, o.m) AS k, COUNT(DISTINCT p) AS a, COUNT(*) AS orders, SUM(v) AS revenue
  FROM o JOIN f USING (p) GROUP BY ALL
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, CAST(g.k AS INTEGER) AS months_since, CAST(n AS BIGINT) AS cohort_size,
       CAST(COALESCE(a, 0) AS BIGINT) AS active, CAST(COALESCE(orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(revenue, 0) AS DECIMAL(18,2)) AS revenue, 100.0::DOUBLE * COALESCE(a, 0) / n AS retention_rate
FROM grid g LEFT JOIN act ON act.cohort = g.cohort AND act.k = g.k
