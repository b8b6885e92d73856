-- Type, filled and null counts of every column of the nine tables.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(COUNT(order_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, CAST(COUNT(customer_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, 'string' AS data_type, CAST(COUNT(order_status) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_status) AS BIGINT) AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(order_purchase_timestamp) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_purchase_timestamp) AS BIGINT) AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(order_approved_at) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_approved_at) AS BIGINT) AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(order_delivered_carrier_date) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_delivered_carrier_date) AS BIGINT) AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(order_delivered_customer_date) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_delivered_customer_date) AS BIGINT) AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(order_estimated_delivery_date) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_estimated_delivery_date) AS BIGINT) AS nulls FROM shop_orders
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, CAST(COUNT(customer_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'string' AS data_type, CAST(COUNT(customer_unique_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(customer_unique_id) AS BIGINT) AS nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'int' AS data_type, CAST(COUNT(customer_zip_code_prefix) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(customer_zip_code_prefix) AS BIGINT) AS nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'string' AS data_type, CAST(COUNT(customer_city) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(customer_city) AS BIGINT) AS nulls FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'string' AS data_type, CAST(COUNT(customer_state) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(customer_state) AS BIGINT) AS nulls FROM customers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(COUNT(order_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS nulls FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'int' AS data_type, CAST(COUNT(order_item_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_item_id) AS BIGINT) AS nulls FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST(COUNT(product_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS nulls FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, CAST(COUNT(seller_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(seller_id) AS BIGINT) AS nulls FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(shipping_limit_date) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(shipping_limit_date) AS BIGINT) AS nulls FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 'decimal(18,2)' AS data_type, CAST(COUNT(price) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(price) AS BIGINT) AS nulls FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'decimal(18,2)' AS data_type, CAST(COUNT(freight_value) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(freight_value) AS BIGINT) AS nulls FROM order_items
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(COUNT(order_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS nulls FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_sequential' AS column_name, 'int' AS data_type, CAST(COUNT(payment_sequential) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(payment_sequential) AS BIGINT) AS nulls FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_type' AS column_name, 'string' AS data_type, CAST(COUNT(payment_type) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(payment_type) AS BIGINT) AS nulls FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_installments' AS column_name, 'int' AS data_type, CAST(COUNT(payment_installments) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(payment_installments) AS BIGINT) AS nulls FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_value' AS column_name, 'decimal(18,2)' AS data_type, CAST(COUNT(payment_value) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(payment_value) AS BIGINT) AS nulls FROM payments
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, 'string' AS data_type, CAST(COUNT(review_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(review_id) AS BIGINT) AS nulls FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(COUNT(order_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(order_id) AS BIGINT) AS nulls FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_score' AS column_name, 'int' AS data_type, CAST(COUNT(review_score) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(review_score) AS BIGINT) AS nulls FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_comment_title' AS column_name, 'string' AS data_type, CAST(COUNT(review_comment_title) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(review_comment_title) AS BIGINT) AS nulls FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_comment_message' AS column_name, 'string' AS data_type, CAST(COUNT(review_comment_message) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(review_comment_message) AS BIGINT) AS nulls FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_creation_date' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(review_creation_date) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(review_creation_date) AS BIGINT) AS nulls FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'timestamp_ntz' AS data_type, CAST(COUNT(review_answer_timestamp) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(review_answer_timestamp) AS BIGINT) AS nulls FROM reviews
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST(COUNT(product_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_id) AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, CAST(COUNT(product_category_name) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_category_name) AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_length' AS column_name, 'int' AS data_type, CAST(COUNT(product_name_length) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_name_length) AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_length' AS column_name, 'int' AS data_type, CAST(COUNT(product_description_length) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_description_length) AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'int' AS data_type, CAST(COUNT(product_photos_qty) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_photos_qty) AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'int' AS data_type, CAST(COUNT(product_weight_g) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_weight_g) AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'int' AS data_type, CAST(COUNT(product_length_cm) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_length_cm) AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'int' AS data_type, CAST(COUNT(product_height_cm) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_height_cm) AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'int' AS data_type, CAST(COUNT(product_width_cm) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_width_cm) AS BIGINT) AS nulls FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, CAST(COUNT(seller_id) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(seller_id) AS BIGINT) AS nulls FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'int' AS data_type, CAST(COUNT(seller_zip_code_prefix) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(seller_zip_code_prefix) AS BIGINT) AS nulls FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'string' AS data_type, CAST(COUNT(seller_city) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(seller_city) AS BIGINT) AS nulls FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'string' AS data_type, CAST(COUNT(seller_state) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(seller_state) AS BIGINT) AS nulls FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'int' AS data_type, CAST(COUNT(geolocation_zip_code_prefix) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(geolocation_zip_code_prefix) AS BIGINT) AS nulls FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 'double' AS data_type, CAST(COUNT(geolocation_lat) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(geolocation_lat) AS BIGINT) AS nulls FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 'double' AS data_type, CAST(COUNT(geolocation_lng) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(geolocation_lng) AS BIGINT) AS nulls FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'string' AS data_type, CAST(COUNT(geolocation_city) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(geolocation_city) AS BIGINT) AS nulls FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'string' AS data_type, CAST(COUNT(geolocation_state) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(geolocation_state) AS BIGINT) AS nulls FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, CAST(COUNT(product_category_name) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_category_name) AS BIGINT) AS nulls FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, 'string' AS data_type, CAST(COUNT(product_category_name_english) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT(product_category_name_english) AS BIGINT) AS nulls FROM category_translation
