SELECT product_id, c.extension AS old_extension, c.updated_at AS old_updated_at,
       s.extension, s.updated_at,
       (c.extension <> s.extension OR c.updated_at <> s.updated_at) IS NOT TRUE AS hidden_by_null,
       (s.updated_at < c.updated_at) IS TRUE AS backdated
FROM image_catalog c JOIN staged_images s USING (product_id)
WHERE c.extension IS DISTINCT FROM s.extension OR c.updated_at IS DISTINCT FROM s.updated_at
