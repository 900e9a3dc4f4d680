WITH mirrored AS (
    SELECT product_id, count(*) AS n, list(lower(coalesce(extension, ''))) AS extensions
    FROM image_catalog WHERE product_id IS NOT NULL GROUP BY product_id
),
seen AS (
    SELECT product_id, count(*) AS n, list(lower(coalesce(extension, ''))) AS extensions
    FROM seen_catalog WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id,
       CASE WHEN s.n IS NULL THEN 'mirror_only'
            WHEN m.n IS NULL THEN 'seen_only'
            WHEN list_has_all(s.extensions, m.extensions) THEN 'agree'
            ELSE 'conflict' END AS status,
       coalesce(m.n, 0) AS mirror_rows, coalesce(s.n, 0) AS seen_rows
FROM mirrored m FULL JOIN seen s USING (product_id)
