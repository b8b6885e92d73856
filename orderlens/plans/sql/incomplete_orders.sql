-- Orders with a null in any column.
SELECT * FROM shop_orders
WHERE order_id IS NULL OR customer_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL
   OR order_approved_at IS NULL OR order_delivered_carrier_date IS NULL
   OR order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL
