SELECT product_id, extension, updated_at FROM catalogs
WHERE step = (SELECT max(step) FROM applied WHERE finished_at <= TIMESTAMP '2024-03-10 12:00:00')
