WITH taken AS (
    SELECT * FROM usable mine
    WHERE NOT EXISTS (
        SELECT 1 FROM usable other
        WHERE other.snapshot_id > mine.snapshot_id AND other.finished_at < mine.finished_at)
),
seen AS (SELECT * FROM snapshot_valid JOIN taken USING (snapshot_id))
SELECT product_id, spelling AS extension, arg_max(taken_at, snapshot_id) AS updated_at
FROM seen WHERE spelling <> '' GROUP BY ALL
UNION ALL
SELECT product_id, NULL, taken_at FROM seen WHERE spelling = ''
