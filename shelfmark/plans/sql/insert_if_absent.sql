SELECT *, TIMESTAMP '2024-03-11 12:00:00' AS updated_at
FROM (
    SELECT DISTINCT * FROM pairs ANTI JOIN seen_catalog USING (product_id, extension)
    WHERE extension IS NOT NULL
    UNION ALL
    SELECT * FROM pairs WHERE extension IS NULL
)
