WITH present AS (
    SELECT product_id, snapshot_id, n - lag(n) OVER (PARTITION BY product_id ORDER BY n) - 1 AS gap
    FROM snapshot_winners JOIN usable USING (snapshot_id)
)
SELECT product_id, count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap,
       count(*) AS present_in, max(snapshot_id) FILTER (gap > 0) AS last_return
FROM present GROUP BY product_id HAVING max(gap) > 0
