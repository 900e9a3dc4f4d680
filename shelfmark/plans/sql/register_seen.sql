WITH seen AS (SELECT DISTINCT * FROM pairs WHERE extension IS NOT NULL),
stamped AS (
    SELECT product_id, extension, 'update' AS action
    FROM seen_catalog SEMI JOIN seen USING (product_id, extension)
    UNION ALL
    SELECT *, 'insert' FROM seen ANTI JOIN seen_catalog USING (product_id, extension)
    UNION ALL
    SELECT *, 'insert' FROM pairs WHERE extension IS NULL
)
SELECT *, 'unchanged' AS action FROM seen_catalog ANTI JOIN seen USING (product_id, extension)
UNION ALL
SELECT product_id, extension, TIMESTAMP '2024-03-11 12:00:00', action FROM stamped
