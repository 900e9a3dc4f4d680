WITH active AS (
    SELECT coalesce(category, '') AS category,
           EXISTS (SELECT 1 FROM image_catalog c WHERE c.product_id = p.product_id) AS has_row,
           EXISTS (SELECT 1 FROM valid v WHERE v.product_id = p.product_id) AS has_file
    FROM product_master p WHERE is_active
)
SELECT category, count(*) AS products,
       count(*) FILTER (has_row) AS in_catalog, count(*) FILTER (has_file) AS with_file,
       count(*) FILTER (has_file AND NOT has_row) AS file_only,
       count(*) FILTER (has_row AND NOT has_file) AS catalog_only,
       with_file / products AS coverage
FROM active GROUP BY category
