SELECT product_id, extension, updated_at FROM winners
UNION ALL
SELECT * FROM staged_images WHERE NOT EXISTS (SELECT 1 FROM valid)
