-- Nulls per column (columns with nulls only), repeated rows per table and repeated primary keys.
SELECT * FROM (
SELECT 'shop_orders' AS table_name, 'missing' AS "check", 'order_id' AS column_name, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'missing' AS "check", 'customer_id' AS column_name, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'missing' AS "check", 'order_status' AS column_name, CAST(COUNT(*) - COUNT(order_status) AS BIGINT) AS count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'missing' AS "check", 'order_purchase_timestamp' AS column_name, CAST(COUNT(*) - COUNT(order_purchase_timestamp) AS BIGINT) AS count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'missing' AS "check", 'order_approved_at' AS column_name, CAST(COUNT(*) - COUNT(order_approved_at) AS BIGINT) AS count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'missing' AS "check", 'order_delivered_carrier_date' AS column_name, CAST(COUNT(*) - COUNT(order_delivered_carrier_date) AS BIGINT) AS count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'missing' AS "check", 'order_delivered_customer_date' AS column_name, CAST(COUNT(*) - COUNT(order_delivered_customer_date) AS BIGINT) AS count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'missing' AS "check", 'order_estimated_delivery_date' AS column_name, CAST(COUNT(*) - COUNT(order_estimated_delivery_date) AS BIGINT) AS count FROM shop_orders
UNION ALL
SELECT 'customers' AS table_name, 'missing' AS "check", 'customer_id' AS column_name, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'missing' AS "check", 'customer_unique_id' AS column_name, CAST(COUNT(*) - COUNT(customer_unique_id) AS BIGINT) AS count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'missing' AS "check", 'customer_zip_code_prefix' AS column_name, CAST(COUNT(*) - COUNT(customer_zip_code_prefix) AS BIGINT) AS count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'missing' AS "check", 'customer_city' AS column_name, CAST(COUNT(*) - COUNT(customer_city) AS BIGINT) AS count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'missing' AS "check", 'customer_state' AS column_name, CAST(COUNT(*) - COUNT(customer_state) AS BIGINT) AS count FROM customers
UNION ALL
SELECT 'order_items' AS table_name, 'missing' AS "check", 'order_id' AS column_name, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'missing' AS "check", 'order_item_id' AS column_name, CAST(COUNT(*) - COUNT(order_item_id) AS BIGINT) AS count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'missing' AS "check", 'product_id' AS column_name, CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'missing' AS "check", 'seller_id' AS column_name, CAST(COUNT(*) - COUNT(seller_id) AS BIGINT) AS count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'missing' AS "check", 'shipping_limit_date' AS column_name, CAST(COUNT(*) - COUNT(shipping_limit_date) AS BIGINT) AS count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'missing' AS "check", 'price' AS column_name, CAST(COUNT(*) - COUNT(price) AS BIGINT) AS count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'missing' AS "check", 'freight_value' AS column_name, CAST(COUNT(*) - COUNT(freight_value) AS BIGINT) AS count FROM order_items
UNION ALL
SELECT 'payments' AS table_name, 'missing' AS "check", 'order_id' AS column_name, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'missing' AS "check", 'payment_sequential' AS column_name, CAST(COUNT(*) - COUNT(payment_sequential) AS BIGINT) AS count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'missing' AS "check", 'payment_type' AS column_name, CAST(COUNT(*) - COUNT(payment_type) AS BIGINT) AS count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'missing' AS "check", 'payment_installments' AS column_name, CAST(COUNT(*) - COUNT(payment_installments) AS BIGINT) AS count FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'missing' AS "check", 'payment_value' AS column_name, CAST(COUNT(*) - COUNT(payment_value) AS BIGINT) AS count FROM payments
UNION ALL
SELECT 'reviews' AS table_name, 'missing' AS "check", 'review_id' AS column_name, CAST(COUNT(*) - COUNT(review_id) AS BIGINT) AS count FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'missing' AS "check", 'order_id' AS column_name, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS count FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'missing' AS "check", 'review_score' AS column_name, CAST(COUNT(*) - COUNT(review_score) AS BIGINT) AS count FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'missing' AS "check", 'review_comment_title' AS column_name, CAST(COUNT(*) - COUNT(review_comment_title) AS BIGINT) AS count FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'missing' AS "check", 'review_comment_message' AS column_name, CAST(COUNT(*) - COUNT(review_comment_message) AS BIGINT) AS count FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'missing' AS "check", 'review_creation_date' AS column_name, CAST(COUNT(*) - COUNT(review_creation_date) AS BIGINT) AS count FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'missing' AS "check", 'review_answer_timestamp' AS column_name, CAST(COUNT(*) - COUNT(review_answer_timestamp) AS BIGINT) AS count FROM reviews
UNION ALL
SELECT 'products' AS table_name, 'missing' AS "check", 'product_id' AS column_name, CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS count FROM products
UNION ALL
SELECT 'products' AS table_name, 'missing' AS "check", 'product_category_name' AS column_name, CAST(COUNT(*) - COUNT(product_category_name) AS BIGINT) AS count FROM products
UNION ALL
SELECT 'products' AS table_name, 'missing' AS "check", 'product_name_length' AS column_name, CAST(COUNT(*) - COUNT(product_name_length) AS BIGINT) AS count FROM products
UNION ALL
SELECT 'products' AS table_name, 'missing' AS "check", 'product_description_length' AS column_name, CAST(COUNT(*) - COUNT(product_description_length) AS BIGINT) AS count FROM products
UNION ALL
SELECT 'products' AS table_name, 'missing' AS "check", 'product_photos_qty' AS column_name, CAST(COUNT(*) - COUNT(product_photos_qty) AS BIGINT) AS count FROM products
UNION ALL
SELECT 'products' AS table_name, 'missing' AS "check", 'product_weight_g' AS column_name, CAST(COUNT(*) - COUNT(product_weight_g) AS BIGINT) AS count FROM products
UNION ALL
SELECT 'products' AS table_name, 'missing' AS "check", 'product_length_cm' AS column_name, CAST(COUNT(*) - COUNT(product_length_cm) AS BIGINT) AS count FROM products
UNION ALL
SELECT 'products' AS table_name, 'missing' AS "check", 'product_height_cm' AS column_name, CAST(COUNT(*) - COUNT(product_height_cm) AS BIGINT) AS count FROM products
UNION ALL
SELECT 'products' AS table_name, 'missing' AS "check", 'product_width_cm' AS column_name, CAST(COUNT(*) - COUNT(product_width_cm) AS BIGINT) AS count FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'missing' AS "check", 'seller_id' AS column_name, CAST(COUNT(*) - COUNT(seller_id) AS BIGINT) AS count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'missing' AS "check", 'seller_zip_code_prefix' AS column_name, CAST(COUNT(*) - COUNT(seller_zip_code_prefix) AS BIGINT) AS count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'missing' AS "check", 'seller_city' AS column_name, CAST(COUNT(*) - COUNT(seller_city) AS BIGINT) AS count FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'missing' AS "check", 'seller_state' AS column_name, CAST(COUNT(*) - COUNT(seller_state) AS BIGINT) AS count FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'missing' AS "check", 'geolocation_zip_code_prefix' AS column_name, CAST(COUNT(*) - COUNT(geolocation_zip_code_prefix) AS BIGINT) AS count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'missing' AS "check", 'geolocation_lat' AS column_name, CAST(COUNT(*) - COUNT(geolocation_lat) AS BIGINT) AS count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'missing' AS "check", 'geolocation_lng' AS column_name, CAST(COUNT(*) - COUNT(geolocation_lng) AS BIGINT) AS count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'missing' AS "check", 'geolocation_city' AS column_name, CAST(COUNT(*) - COUNT(geolocation_city) AS BIGINT) AS count FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'missing' AS "check", 'geolocation_state' AS column_name, CAST(COUNT(*) - COUNT(geolocation_state) AS BIGINT) AS count FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'missing' AS "check", 'product_category_name' AS column_name, CAST(COUNT(*) - COUNT(product_category_name) AS BIGINT) AS count FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'missing' AS "check", 'product_category_name_english' AS column_name, CAST(COUNT(*) - COUNT(product_category_name_english) AS BIGINT) AS count FROM category_translation
) WHERE count > 0
UNION ALL
SELECT 'shop_orders' AS table_name, 'duplicate_rows' AS "check", CAST(NULL AS VARCHAR) AS column_name,
       CAST((SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS count
UNION ALL SELECT 'customers', 'duplicate_rows', NULL, (SELECT COUNT(*) FROM customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers))
UNION ALL SELECT 'order_items', 'duplicate_rows', NULL, (SELECT COUNT(*) FROM order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'payments', 'duplicate_rows', NULL, (SELECT COUNT(*) FROM payments) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM payments))
UNION ALL SELECT 'reviews', 'duplicate_rows', NULL, (SELECT COUNT(*) FROM reviews) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM reviews))
UNION ALL SELECT 'products', 'duplicate_rows', NULL, (SELECT COUNT(*) FROM products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'sellers', 'duplicate_rows', NULL, (SELECT COUNT(*) FROM sellers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sellers))
UNION ALL SELECT 'geolocation', 'duplicate_rows', NULL, (SELECT COUNT(*) FROM geolocation) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM geolocation))
UNION ALL SELECT 'category_translation', 'duplicate_rows', NULL, (SELECT COUNT(*) FROM category_translation) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM category_translation))
UNION ALL SELECT 'customers', 'duplicate_key', 'customer_id', (SELECT COUNT(*) - COUNT(DISTINCT customer_id) - (CASE WHEN COUNT(*) > COUNT(customer_id) THEN 1 ELSE 0 END) FROM customers)
UNION ALL SELECT 'shop_orders', 'duplicate_key', 'order_id', (SELECT COUNT(*) - COUNT(DISTINCT order_id) - (CASE WHEN COUNT(*) > COUNT(order_id) THEN 1 ELSE 0 END) FROM shop_orders)
UNION ALL SELECT 'products', 'duplicate_key', 'product_id', (SELECT COUNT(*) - COUNT(DISTINCT product_id) - (CASE WHEN COUNT(*) > COUNT(product_id) THEN 1 ELSE 0 END) FROM products)
UNION ALL SELECT 'sellers', 'duplicate_key', 'seller_id', (SELECT COUNT(*) - COUNT(DISTINCT seller_id) - (CASE WHEN COUNT(*) > COUNT(seller_id) THEN 1 ELSE 0 END) FROM sellers)
UNION ALL SELECT 'reviews', 'duplicate_key', 'review_id', (SELECT COUNT(*) - COUNT(DISTINCT review_id) - (CASE WHEN COUNT(*) > COUNT(review_id) THEN 1 ELSE 0 END) FROM reviews)
