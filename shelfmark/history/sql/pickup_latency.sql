WITH versions AS (
    SELECT mtime, min(n) AS n FROM snapshot_valid JOIN usable USING (snapshot_id)
    WHERE mtime IS NOT NULL GROUP BY root, name, mtime
),
gathered AS (
    SELECT u.snapshot_id, count(mtime) AS new_versions,
           count(*) FILTER (mtime <= previous.taken_at) AS backdated,
           list_sort(list(greatest(epoch_us(u.taken_at) - epoch_us(mtime), 0) / 1e6)
               FILTER (mtime > previous.taken_at)) AS delays
    FROM usable u
    JOIN usable previous ON previous.n = u.n - 1
    LEFT JOIN versions v ON v.n = u.n
    GROUP BY u.snapshot_id
)
SELECT snapshot_id, new_versions, backdated,
       delays[(len(delays) + 1) // 2] AS p50_seconds,
       delays[(19 * len(delays) + 19) // 20] AS p95_seconds,
       delays[-1] AS max_seconds
FROM gathered
