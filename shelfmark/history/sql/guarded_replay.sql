WITH RECURSIVE present AS (
    SELECT n, snapshot_id, product_id FROM snapshot_winners JOIN usable USING (snapshot_id)
),
sizes AS (SELECT n, snapshot_id, count(*) AS products FROM present GROUP BY ALL),
shared AS (
    SELECT a.snapshot_id AS earlier, b.snapshot_id AS later, count(*) AS kept
    FROM present a JOIN present b ON a.product_id = b.product_id AND a.n < b.n GROUP BY ALL
),
verdicts AS (
    SELECT n, snapshot_id, NULL::BIGINT AS baseline_id, products, products AS inserts,
           0::BIGINT AS deletes, true AS accepted
    FROM sizes WHERE n = 1
    UNION ALL
    SELECT s.n, s.snapshot_id, base.snapshot_id, s.products, s.products - coalesce(kept, 0),
           base.products - coalesce(kept, 0),
           5 * (base.products - coalesce(kept, 0)) <= base.products
    FROM verdicts v
    JOIN sizes s ON s.n = v.n + 1
    JOIN sizes base ON base.snapshot_id = if(v.accepted, v.snapshot_id, v.baseline_id)
    LEFT JOIN shared ON earlier = base.snapshot_id AND later = s.snapshot_id
)
SELECT * EXCLUDE (n) FROM verdicts
