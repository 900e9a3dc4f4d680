SELECT product_id, nullif(lower(spelling), '') AS extension, mtime AS updated_at, root, name
FROM valid
