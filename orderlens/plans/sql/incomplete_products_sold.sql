-- Products with any null attribute that were sold, with their item rows.
SELECT p.*, CAST(s.item_rows AS BIGINT) AS item_rows
FROM products p
JOIN (SELECT product_id, COUNT(*) AS item_rows FROM order_items GROUP BY product_id) s
  ON p.product_id IS NOT DISTINCT FROM s.product_id
WHERE p.product_id IS NULL OR p.product_category_name IS NULL OR p.product_name_length IS NULL
   OR p.product_description_length IS NULL OR p.product_photos_qty IS NULL OR p.product_weight_g IS NULL
   OR p.product_length_cm IS NULL OR p.product_height_cm IS NULL OR p.product_width_cm IS NULL
