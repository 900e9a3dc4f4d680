SELECT * FROM staged_images ANTI JOIN image_catalog USING (product_id)
