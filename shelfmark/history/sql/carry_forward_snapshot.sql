WITH pool AS (
    SELECT * FROM snapshot_valid SEMI JOIN snapshot_markers USING (snapshot_id)
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY root)
)
SELECT product_id, nullif(lower(spelling), '') AS extension,
       date_trunc('second', mtime) AS updated_at, root, snapshot_id
FROM pool
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY mtime DESC NULLS LAST, name, root) = 1
