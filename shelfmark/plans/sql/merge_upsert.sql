SELECT product_id,
       if(c.extension <> s.extension OR c.updated_at <> s.updated_at,
          s.extension, c.extension) AS extension,
       if(c.extension <> s.extension OR c.updated_at <> s.updated_at,
          s.updated_at, c.updated_at) AS updated_at
FROM image_catalog c LEFT JOIN staged_images s USING (product_id)
UNION ALL
SELECT * FROM staged_images ANTI JOIN image_catalog USING (product_id)
