-- Persons per order count.
SELECT total_orders, CAST(COUNT(*) AS BIGINT) AS persons
FROM (SELECT c.customer_unique_id, CAST(COUNT(*) AS BIGINT) AS total_orders
      FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1)
GROUP BY total_orders
