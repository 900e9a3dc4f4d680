SELECT count(*) AS valid_files, count(DISTINCT product_id) AS unique_keys FROM valid
