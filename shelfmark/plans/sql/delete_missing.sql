SELECT * FROM image_catalog
WHERE product_id IN (SELECT product_id FROM staged_images)
   OR NOT EXISTS (SELECT 1 FROM staged_images)
