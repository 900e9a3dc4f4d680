SELECT 'image_catalog' AS catalog_name, count(*) AS row_count,
       count(*) - count(product_id) AS null_keys,
       count(*) - count(extension) AS null_extensions,
       count(*) - count(updated_at) AS null_times,
       count(*) FILTER (updated_at > TIMESTAMP '2024-03-11 12:00:00') AS future_times,
       count(product_id) FILTER (nth = 2) AS repeated_keys,
       count(product_id) FILTER (nth > 1) AS surplus_rows
FROM (SELECT *, row_number() OVER (PARTITION BY product_id) AS nth FROM image_catalog)
UNION ALL
SELECT 'seen_catalog' AS catalog_name, count(*) AS row_count,
       count(*) - count(product_id) AS null_keys,
       count(*) - count(extension) AS null_extensions,
       count(*) - count(updated_at) AS null_times,
       count(*) FILTER (updated_at > TIMESTAMP '2024-03-11 12:00:00') AS future_times,
       count(product_id) FILTER (nth = 2) AS repeated_keys,
       count(product_id) FILTER (nth > 1) AS surplus_rows
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, extension) AS nth FROM seen_catalog)
