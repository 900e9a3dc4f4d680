WITH known AS (
    SELECT product_id, coalesce(extension, '') AS spelling, max(updated_at) AS last_seen
    FROM seen_catalog WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, spelling AS extension, last_seen,
       (epoch_us(TIMESTAMP '2024-03-11 12:00:00') - epoch_us(last_seen))
           // 86400000000 AS days_unseen,
       product_id IN (SELECT product_id FROM valid) AS product_has_file
FROM known ANTI JOIN valid USING (product_id, spelling)
WHERE days_unseen >= 30
