-- The ten categories with the most item rows.
SELECT p.product_category_name, CAST(COUNT(*) AS BIGINT) AS item_rows
FROM order_items i JOIN products p ON i.product_id = p.product_id
WHERE p.product_category_name IS NOT NULL
GROUP BY 1 ORDER BY item_rows DESC, product_category_name LIMIT 10
