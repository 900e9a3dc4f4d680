WITH above AS (
    SELECT DISTINCT root[1:slash - 1] AS folder
    FROM (SELECT root, unnest(range(2, length(root) + 1)) AS slash FROM listed GROUP BY root)
    WHERE root[slash] = '/'
)
SELECT folder, count(DISTINCT root) AS roots, count(*) AS entries,
       count(product_id) AS valid_files, count(*) FILTER (is_candidate) AS removable,
       (SELECT count(*) FROM winners w WHERE starts_with(w.root || '/', folder || '/')) AS winners,
       max(mtime) FILTER (product_id IS NOT NULL) AS newest_mtime
FROM listed JOIN above ON starts_with(root || '/', folder || '/')
GROUP BY folder
