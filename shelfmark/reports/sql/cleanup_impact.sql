WITH RECURSIVE reached AS (
    SELECT root, name, name AS rel_path FROM top_nodes
    UNION
    SELECT root, name, link_to FROM reached JOIN disk_nodes USING (root, rel_path) WHERE kind = 'link'
),
files AS (
    SELECT t.product_id, r.root, r.name, n.mtime,
           EXISTS (
               SELECT 1 FROM reached way JOIN top_nodes c ON c.root = way.root AND c.name = way.rel_path
               WHERE way.root = r.root AND way.name = r.name AND c.is_candidate) AS breaks
    FROM reached r JOIN disk_nodes n USING (root, rel_path) JOIN top_nodes t USING (root, name)
    WHERE n.kind = 'file' AND t.product_id IS NOT NULL
)
SELECT product_id, count(*) FILTER (breaks) AS broken_links,
       CASE WHEN bool_and(breaks) THEN 'lost'
            WHEN first(breaks ORDER BY mtime DESC, name, root) THEN 'replaced'
            ELSE 'kept' END AS outcome,
       first(root ORDER BY mtime DESC, name, root) FILTER (NOT breaks) AS root,
       first(name ORDER BY mtime DESC, name, root) FILTER (NOT breaks) AS name
FROM files
GROUP BY product_id
HAVING bool_or(breaks)
