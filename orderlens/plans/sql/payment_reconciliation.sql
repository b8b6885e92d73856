-- Paid total against item total of every order found in orders, items or payments.
WITH i AS (
  SELECT order_id, SUM(v) AS t FROM (SELECT DISTINCT order_id, order_item_id, price + freight_value AS v FROM order_items) GROUP BY order_id
),
p AS (SELECT order_id, SUM(payment_value) AS t FROM payments GROUP BY order_id),
ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM i UNION SELECT order_id FROM p)
SELECT ids.order_id, o.order_status, CAST(i.t AS DECIMAL(18,2)) AS item_total, CAST(p.t AS DECIMAL(18,2)) AS paid_total,
       CAST(COALESCE(p.t, 0) - COALESCE(i.t, 0) AS DECIMAL(18,2)) AS difference,
       COALESCE(p.t, 0) = COALESCE(i.t, 0) AS balanced
FROM ids LEFT JOIN shop_orders o USING (order_id) LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
