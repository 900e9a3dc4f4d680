SELECT product_id, extension, max(updated_at) AS updated_at, count(*) AS merged_rows
FROM seen_catalog WHERE product_id IS NOT NULL
GROUP BY product_id, extension
