-- Persons by RFM segment at the start of each quarter and at the one before.
WITH ov AS (SELECT order_id, SUM(price + freight_value) AS v FROM order_items GROUP BY order_id),
ends AS (SELECT MIN(order_purchase_timestamp) AS a, MAX(order_purchase_timestamp) AS b FROM shop_orders),
d AS (SELECT UNNEST(generate_series(date_trunc('quarter', a) + INTERVAL 3 MONTH, b, INTERVAL 3 MONTH)) AS d FROM ends),
ref AS (SELECT d, MAX(order_purchase_timestamp) AS ref FROM d JOIN shop_orders ON order_purchase_timestamp < d GROUP BY d),
base AS (
  SELECT d, c.customer_unique_id AS p, COUNT(*) AS f,
         floor((epoch_us(MAX(ref)) - epoch_us(MAX(o.order_purchase_timestamp))) / 86400000000) AS r
  FROM ref JOIN shop_orders o ON o.order_purchase_timestamp < d JOIN customers c USING (customer_id) GROUP BY ALL
),
e AS (SELECT d, quantile_cont(CAST(r AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS q, COUNT(*) AS n FROM base GROUP BY d),
s AS (
  SELECT d, p, 5 - CAST(r > q[1] AS INT) - CAST(r > q[2] AS INT) - CAST(r > q[3] AS INT) - CAST(r > q[4] AS INT) AS rs,
         GREATEST(1, CAST(ceil(5.0::DOUBLE * (ROW_NUMBER() OVER (PARTITION BY d ORDER BY f, p) - 1) / GREATEST(n - 1, 1)) AS INT)) AS fs
  FROM base JOIN e USING (d)
),
g AS (
  SELECT d, p, CASE WHEN rs = 5 AND fs = 5 THEN 'Champions' WHEN rs >= 4 AND fs >= 4 THEN 'Loyal Customers'
                    WHEN rs >= 4 THEN 'Potential Loyalists' WHEN rs = 3 THEN 'Need Attention'
                    WHEN fs >= 3 THEN 'At Risk' ELSE 'Lost Customers' END AS seg
  FROM s
),
m AS (SELECT d, seg, LAG(seg, 1, 'New') OVER (PARTITION BY p ORDER BY d) AS before FROM g)
SELECT CAST(d AS DATE) AS snapshot_date, before AS from_segment, seg AS to_segment, CAST(COUNT(*) AS BIGINT) AS customers
FROM m GROUP BY ALL
