WITH tied AS (
    SELECT * FROM valid
    QUALIFY rank() OVER (PARTITION BY product_id ORDER BY mtime DESC NULLS LAST) = 1
)
SELECT product_id, mtime, count(DISTINCT (root, name)) AS tied_files,
       list_sort(list(DISTINCT lower(spelling))) AS extensions, min(name) AS chosen_name
FROM tied
GROUP BY product_id, mtime
HAVING count(DISTINCT lower(spelling)) > 1
