WITH pointing AS (
    SELECT try_cast(regexp_extract(name, '^[0-9]+') AS BIGINT) AS id, root, name, spelling,
           max(mtime) AS mtime
    FROM listed WHERE is_candidate GROUP BY ALL
)
SELECT id AS product_id, root, name,
       id || if(spelling = '', '', '.' || lower(spelling)) AS proposed_name,
       count(*) OVER (PARTITION BY id) AS candidates
FROM pointing
WHERE id IS NOT NULL AND id NOT IN (SELECT product_id FROM valid)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY mtime DESC NULLS LAST, name, root) = 1
