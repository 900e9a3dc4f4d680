WITH lowered AS (
    SELECT product_id, nullif(lower(extension), '') AS extension, updated_at
    FROM image_catalog WHERE product_id IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY product_id) AS merged_rows FROM lowered
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, extension NULLS LAST) = 1
