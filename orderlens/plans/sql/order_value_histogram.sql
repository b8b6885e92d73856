-- Equal-width histogram of order values, 50 bins.
WITH src AS (
SELECT order_id, CAST(SUM(price + freight_value) AS DECIMAL(18,2)) AS order_value
FROM order_items
GROUP BY order_id
),
vals AS (SELECT CAST(order_value AS DOUBLE) AS v FROM src WHERE order_value IS NOT NULL),
rng AS (SELECT MIN(v) AS lo, MAX(v) AS hi FROM vals),
grid AS (
  SELECT CAST(i AS INTEGER) AS bin,
         CASE WHEN hi = lo THEN lo ELSE lo + CAST(i - 1 AS DOUBLE) * ((hi - lo) / 50.0) END AS blo,
         CASE WHEN hi = lo THEN hi ELSE lo + CAST(i AS DOUBLE) * ((hi - lo) / 50.0) END AS bhi,
         hi = lo AS flat, hi AS vmax
  FROM rng, range(1, 51) t(i) WHERE lo IS NOT NULL AND (hi > lo OR i = 1)
)
SELECT g.bin, g.blo AS lo, g.bhi AS hi,
       CAST((SELECT COUNT(*) FROM vals k WHERE g.flat OR (k.v >= g.blo AND (k.v < g.bhi OR (g.bin = 50 AND k.v <= g.vmax)))) AS BIGINT) AS count
FROM grid g
