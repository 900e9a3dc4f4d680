WITH held AS (
    SELECT snapshot_id, count(*) AS entries, count(product_id) AS valid_files,
           count(DISTINCT product_id) AS unique_keys
    FROM snapshots GROUP BY snapshot_id
)
SELECT snapshot_id, taken_at,
       CASE WHEN taken_at IS NULL THEN 'unfinished'
            WHEN hour(timezone('America/Sao_Paulo', timezone('UTC', taken_at)))
                 NOT BETWEEN 7 AND 18 THEN 'out_of_hours'
            WHEN coalesce(held.valid_files, 0) = 0 THEN 'empty'
            WHEN snapshot_id IN (SELECT snapshot_id FROM applied) THEN 'applied'
            ELSE 'late' END AS outcome,
       coalesce(entries, 0) AS entries, coalesce(valid_files, 0) AS valid_files,
       coalesce(unique_keys, 0) AS unique_keys
FROM (SELECT DISTINCT snapshot_id, taken_at FROM snapshot_markers)
FULL JOIN held USING (snapshot_id)
