SELECT 'cleanup' AS job, 'remove' AS action, count(DISTINCT (root, name)) AS row_count
FROM listed WHERE is_candidate
UNION ALL
SELECT 'sync', 'insert', count(*) FROM winners ANTI JOIN image_catalog USING (product_id)
UNION ALL
SELECT 'sync', 'update', count(*) FROM image_catalog c JOIN winners w USING (product_id)
WHERE c.extension <> w.extension OR c.updated_at <> w.updated_at
UNION ALL
SELECT 'sync', 'delete', count(*) FROM image_catalog ANTI JOIN winners USING (product_id)
WHERE EXISTS (SELECT 1 FROM valid)
UNION ALL
SELECT 'seen', 'update', count(*) FROM seen_catalog SEMI JOIN pairs USING (product_id, extension)
UNION ALL
SELECT 'seen', 'insert',
       count(DISTINCT (product_id, extension)) FILTER (extension IS NOT NULL)
           + count(*) FILTER (extension IS NULL)
FROM pairs ANTI JOIN seen_catalog USING (product_id, extension)
