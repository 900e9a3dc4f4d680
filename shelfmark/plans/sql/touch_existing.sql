SELECT * FROM seen_catalog ANTI JOIN pairs USING (product_id, extension)
UNION ALL
SELECT product_id, extension, TIMESTAMP '2024-03-11 12:00:00'
FROM seen_catalog SEMI JOIN pairs USING (product_id, extension)
