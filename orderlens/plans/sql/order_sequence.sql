-- Chronological position of each order within its person's orders.
SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp,
       CAST(ROW_NUMBER() OVER (PARTITION BY c.customer_unique_id
                               ORDER BY o.order_purchase_timestamp, o.order_id) AS INTEGER) AS order_rank
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
