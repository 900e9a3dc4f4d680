SELECT root, count(*) AS entries,
       count(*) FILTER (NOT is_file) AS non_files,
       count(product_id) AS valid_files,
       count(*) FILTER (is_candidate) AS removable,
       count(*) FILTER (is_file AND product_id IS NULL AND NOT is_candidate) AS stranded,
       count(DISTINCT product_id) AS products,
       (SELECT count(*) FROM winners w WHERE w.root = l.root) AS winners,
       max(mtime) FILTER (product_id IS NOT NULL) AS newest_mtime
FROM listed l
GROUP BY root
