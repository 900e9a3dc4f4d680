SELECT snapshot_id, root, count(*) AS entries, count(product_id) AS valid_files,
       count(*) FILTER (is_file AND product_id IS NULL) AS rejected,
       count(DISTINCT product_id) AS unique_keys
FROM snapshots GROUP BY snapshot_id, root
