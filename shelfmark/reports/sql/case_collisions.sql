SELECT root, lower(name) AS folded_name, count(DISTINCT name) AS files,
       first(name ORDER BY mtime DESC NULLS LAST, name) AS newest_name
FROM file_listing WHERE is_file
GROUP BY ALL HAVING files > 1
