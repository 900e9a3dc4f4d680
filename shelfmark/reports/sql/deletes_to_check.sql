WITH pointing AS (
    SELECT DISTINCT try_cast(regexp_extract(trimmed, '^[0-9]+') AS BIGINT) AS id, root, name
    FROM rejects
)
SELECT product_id, category,
       (SELECT max(updated_at) FROM seen_catalog s WHERE s.product_id = p.product_id) AS last_seen,
       (SELECT count(*) FROM pointing WHERE id = p.product_id) AS misnamed_files
FROM product_master p
SEMI JOIN image_catalog USING (product_id)
ANTI JOIN valid USING (product_id)
WHERE is_active AND EXISTS (SELECT 1 FROM valid)
