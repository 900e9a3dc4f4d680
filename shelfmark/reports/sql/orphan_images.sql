SELECT v.product_id, if(p.product_id IS NULL, 'unknown', 'inactive') AS reason,
       count(DISTINCT (root, name)) AS files, count(DISTINCT root) AS roots,
       max(mtime) AS newest_mtime
FROM valid v LEFT JOIN product_master p ON p.product_id = v.product_id
WHERE p.product_id IS NULL OR NOT is_active
GROUP BY 1, 2
