WITH judged AS (
    SELECT c.*, w.extension AS new_extension, w.updated_at AS new_updated_at,
           CASE WHEN NOT EXISTS (SELECT 1 FROM valid) THEN 'unchanged'
                WHEN w.product_id IS NULL THEN 'delete'
                WHEN c.extension <> w.extension
                  OR c.updated_at <> w.updated_at THEN 'update'
                ELSE 'unchanged' END AS action
    FROM image_catalog c LEFT JOIN winners w USING (product_id)
)
SELECT product_id, extension, updated_at, action FROM judged WHERE action <> 'update'
UNION ALL
SELECT product_id, new_extension, new_updated_at, action FROM judged WHERE action = 'update'
UNION ALL
SELECT product_id, extension, updated_at, 'insert'
FROM winners ANTI JOIN image_catalog USING (product_id)
