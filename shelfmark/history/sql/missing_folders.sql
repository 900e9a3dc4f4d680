WITH folders AS (
    SELECT DISTINCT n, snapshot_id, root FROM snapshot_entries JOIN usable USING (snapshot_id)
),
held AS (SELECT DISTINCT n, root, product_id FROM snapshot_valid JOIN usable USING (snapshot_id)),
at_risk AS (
    SELECT u.snapshot_id, h.root,
           NOT EXISTS (SELECT 1 FROM held k WHERE k.n = u.n AND k.product_id = h.product_id) AS lost
    FROM held h JOIN usable u ON u.n = h.n + 1
    WHERE NOT EXISTS (SELECT 1 FROM folders f WHERE f.n = u.n AND f.root = h.root)
)
SELECT snapshot_id, root, count(*) AS products_before, count(*) FILTER (lost) AS products_lost,
       (SELECT min(f.snapshot_id) FROM folders f
        WHERE f.root = r.root AND f.snapshot_id > r.snapshot_id) AS back_in
FROM at_risk r GROUP BY snapshot_id, root
