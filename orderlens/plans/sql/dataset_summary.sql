-- Row and column count of every raw table.
SELECT 'shop_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, 8 AS column_count FROM shop_orders
UNION ALL SELECT 'customers', COUNT(*), 5 FROM customers
UNION ALL SELECT 'order_items', COUNT(*), 7 FROM order_items
UNION ALL SELECT 'payments', COUNT(*), 5 FROM payments
UNION ALL SELECT 'reviews', COUNT(*), 7 FROM reviews
UNION ALL SELECT 'products', COUNT(*), 9 FROM products
UNION ALL SELECT 'sellers', COUNT(*), 4 FROM sellers
UNION ALL SELECT 'geolocation', COUNT(*), 5 FROM geolocation
UNION ALL SELECT 'category_translation', COUNT(*), 2 FROM category_translation
