-- Categories that buyers return for, by the category of their first order.
WITH o AS (
  SELECT o.order_id, c.customer_unique_id AS p,
         ROW_NUMBER() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS k
  FROM shop_orders o JOIN customers c USING (customer_id)
),
cat AS (
  SELECT DISTINCT p, k = 1 AS is_first, product_category_name AS c
  FROM o JOIN order_items USING (order_id) JOIN products USING (product_id) WHERE product_category_name IS NOT NULL
),
a AS (SELECT p, c FROM cat WHERE is_first),
b AS (SELECT p, c FROM cat WHERE NOT is_first AND p IN (SELECT p FROM a)),
na AS (SELECT c, COUNT(*) AS n FROM a GROUP BY c),
nb AS (SELECT c, COUNT(*) AS n FROM b GROUP BY c),
ab AS (SELECT a.c AS x, b.c AS y, COUNT(*) AS n FROM a JOIN b USING (p) GROUP BY ALL)
SELECT x AS from_category, y AS to_category, CAST(na.n AS BIGINT) AS buyers, CAST(ab.n AS BIGINT) AS followers,
       100.0::DOUBLE * ab.n / na.n AS follow_rate,
       (ab.n / na.n) / (nb.n / (SELECT COUNT(DISTINCT p) FROM a)) AS lift
FROM ab JOIN na ON na.c = x JOIN nb ON nb.c = y
