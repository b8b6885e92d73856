-- Child rows and distinct values whose reference finds no parent; null matches null.
SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, 'customers' AS parent_table,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows, CAST(COUNT(DISTINCT o.customer_id) + COALESCE(MAX(CASE WHEN o.customer_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS orphan_keys
FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id IS NOT DISTINCT FROM o.customer_id)
UNION ALL
SELECT 'order_items', 'order_id', 'shop_orders', COUNT(*), COUNT(DISTINCT i.order_id) + COALESCE(MAX(CASE WHEN i.order_id IS NULL THEN 1 ELSE 0 END), 0)
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id IS NOT DISTINCT FROM i.order_id)
UNION ALL
SELECT 'order_items', 'product_id', 'products', COUNT(*), COUNT(DISTINCT i.product_id) + COALESCE(MAX(CASE WHEN i.product_id IS NULL THEN 1 ELSE 0 END), 0)
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id IS NOT DISTINCT FROM i.product_id)
UNION ALL
SELECT 'order_items', 'seller_id', 'sellers', COUNT(*), COUNT(DISTINCT i.seller_id) + COALESCE(MAX(CASE WHEN i.seller_id IS NULL THEN 1 ELSE 0 END), 0)
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id IS NOT DISTINCT FROM i.seller_id)
