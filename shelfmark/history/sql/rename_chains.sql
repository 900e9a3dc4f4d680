WITH RECURSIVE earlier AS (SELECT n + 1 AS n, root, name, mtime FROM usable_files),
vanished AS (
    SELECT n, root, mtime, min(name) AS old_name
    FROM earlier ANTI JOIN usable_files USING (n, root, name) GROUP BY ALL HAVING count(*) = 1
),
appeared AS (
    SELECT n, root, mtime, min(name) AS new_name
    FROM usable_files ANTI JOIN earlier USING (n, root, name) GROUP BY ALL HAVING count(*) = 1
),
renamed AS (
    SELECT n, snapshot_id, root, old_name, new_name
    FROM vanished JOIN appeared USING (n, root, mtime) JOIN usable USING (n)
),
continued AS (
    SELECT b.*, a.n AS from_n
    FROM renamed a JOIN renamed b ON b.root = a.root AND b.old_name = a.new_name AND b.n > a.n
    WHERE b.n - a.n = (
        SELECT count(*) FROM usable_files f
        WHERE f.root = a.root AND f.name = a.new_name AND f.n >= a.n AND f.n < b.n)
),
chains AS (
    SELECT root, old_name AS first_name, snapshot_id AS first_snapshot_id,
           new_name AS last_name, snapshot_id AS last_snapshot_id, 1::BIGINT AS renames, n
    FROM renamed ANTI JOIN continued USING (n, root, old_name)
    UNION ALL
    SELECT c.root, first_name, first_snapshot_id, r.new_name, r.snapshot_id, renames + 1, r.n
    FROM chains c
    JOIN continued r ON r.root = c.root AND r.old_name = c.last_name AND r.from_n = c.n
)
SELECT * EXCLUDE (n) FROM chains
QUALIFY renames = max(renames) OVER (PARTITION BY root, first_name, first_snapshot_id)
