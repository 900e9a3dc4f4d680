SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM valid) THEN 'unchanged'
            WHEN w.product_id IS NULL THEN 'delete'
            WHEN c.product_id IS NULL THEN 'insert'
            WHEN c.extension <> w.extension OR c.updated_at <> w.updated_at THEN 'update'
            ELSE 'unchanged' END AS action,
       coalesce(c.extension, '') AS old_extension, coalesce(w.extension, '') AS new_extension,
       count(*) AS row_count, count(*) FILTER (w.updated_at < c.updated_at) AS backdated
FROM image_catalog c FULL JOIN winners w ON c.product_id = w.product_id
GROUP BY 1, 2, 3
