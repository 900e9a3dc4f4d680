WITH earlier AS (SELECT * REPLACE (step + 1 AS step) FROM catalogs),
changes AS (
    SELECT *, 'insert' AS action FROM catalogs ANTI JOIN earlier USING (step, product_id)
    UNION ALL
    SELECT *, 'delete' FROM earlier ANTI JOIN catalogs USING (step, product_id)
    UNION ALL
    SELECT c.*, 'update' FROM catalogs c JOIN earlier e USING (step, product_id)
    WHERE c.extension <> e.extension OR c.updated_at <> e.updated_at
)
SELECT snapshot_id, product_id, action, extension, updated_at FROM changes JOIN applied USING (step)
