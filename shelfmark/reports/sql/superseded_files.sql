SELECT *, row_number() OVER newest AS age_rank,
       first(root) OVER newest AS winner_root, first(name) OVER newest AS winner_name
FROM (SELECT root, name, product_id, max(mtime) AS mtime FROM valid GROUP BY ALL)
WINDOW newest AS (PARTITION BY product_id ORDER BY mtime DESC NULLS LAST, name, root)
QUALIFY age_rank > 1
