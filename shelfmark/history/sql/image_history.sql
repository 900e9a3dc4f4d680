WITH islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY product_id, extension, updated_at ORDER BY n) AS i
    FROM snapshot_winners JOIN usable USING (snapshot_id)
),
runs AS (
    SELECT product_id, extension, updated_at, i, min(n) AS first_n, max(n) AS last_n
    FROM islands GROUP BY ALL
)
SELECT product_id, opening.snapshot_id AS first_snapshot_id, extension, updated_at,
       opening.taken_at AS valid_from, closing.taken_at AS valid_to
FROM runs
JOIN usable opening ON opening.n = first_n
LEFT JOIN usable closing ON closing.n = last_n + 1
