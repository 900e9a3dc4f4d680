WITH listed AS (${listed}),
valid AS (SELECT * FROM listed WHERE product_id IS NOT NULL),
rejects AS (SELECT * FROM listed WHERE is_file AND product_id IS NULL),
pairs AS (SELECT product_id, nullif(spelling, '') AS extension FROM valid),
winners AS (
    SELECT product_id, nullif(lower(spelling), '') AS extension,
           date_trunc('second', mtime) AS updated_at, root, name
    FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY mtime DESC NULLS LAST, name, root) = 1
),

-- The nodes directly inside a root, judged as if they were all files.
top_nodes AS (${top_nodes}),

snapshots AS (${snapshots}),
snapshot_valid AS (SELECT * FROM snapshots WHERE product_id IS NOT NULL),
snapshot_winners AS (
    SELECT snapshot_id, product_id, nullif(lower(spelling), '') AS extension,
           date_trunc('second', mtime) AS updated_at
    FROM snapshot_valid
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, product_id ORDER BY mtime DESC NULLS LAST, name, root) = 1
),
-- The marked snapshots that hold a valid file, numbered from 1 as n.
usable AS (
    SELECT *, row_number() OVER (ORDER BY snapshot_id) AS n
    FROM (SELECT DISTINCT snapshot_id, taken_at, finished_at FROM snapshot_markers)
    WHERE snapshot_id IN (SELECT snapshot_id FROM snapshot_valid)
),
usable_files AS (
    SELECT n, root, name, max(mtime) AS mtime
    FROM snapshot_entries JOIN usable USING (snapshot_id)
    WHERE is_file
    GROUP BY n, root, name
),
in_hours AS (
    SELECT * FROM usable
    WHERE hour(timezone('America/Sao_Paulo', timezone('UTC', taken_at))) BETWEEN 7 AND 18
),
-- The snapshots that the recurring sync applies, numbered from 1 as step.
applied AS (
    SELECT snapshot_id, finished_at, row_number() OVER (ORDER BY snapshot_id) AS step
    FROM in_hours mine
    WHERE NOT EXISTS (
        SELECT 1 FROM in_hours other
        WHERE other.snapshot_id > mine.snapshot_id AND other.finished_at < mine.finished_at)
),
offers AS (
    SELECT step, product_id, extension, updated_at
    FROM snapshot_winners JOIN applied USING (snapshot_id)
),
-- The whole mirror catalog after each step.
catalogs AS (
    WITH RECURSIVE replayed AS (
        SELECT * FROM offers WHERE step = 1
        UNION ALL
        SELECT step, product_id,
               if(takes, extension, held_extension), if(takes, updated_at, held_at)
        FROM (
            SELECT o.*, c.extension AS held_extension, c.updated_at AS held_at,
                   c.product_id IS NULL
                       OR c.extension <> o.extension OR c.updated_at <> o.updated_at AS takes
            FROM offers o LEFT JOIN replayed c USING (product_id)
            WHERE o.step = (SELECT max(step) + 1 FROM replayed))
    )
    SELECT * FROM replayed
)
