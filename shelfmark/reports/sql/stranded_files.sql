SELECT DISTINCT root, name, if(stem = trimmed, 'bad_key', 'padded') AS cause,
       trimmed_value AS product_id,
       EXISTS (SELECT 1 FROM valid v WHERE v.product_id = r.trimmed_value) AS has_valid_file
FROM rejects r WHERE NOT is_candidate
