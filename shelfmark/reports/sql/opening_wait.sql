WITH timed AS (
    SELECT *,
           timezone('America/Sao_Paulo', timezone('UTC', mtime)) AS saved,
           CASE WHEN hour(saved) < 7 THEN saved::DATE + INTERVAL 7 HOUR
                WHEN hour(saved) >= 19 THEN saved::DATE + INTERVAL 31 HOUR END AS next_opening,
           (coalesce(epoch_us(timezone('America/Sao_Paulo', next_opening)), epoch_us(mtime))
               - epoch_us(mtime)) / 1e6 AS wait_seconds
    FROM file_listing
)
SELECT root, name, mtime, hour(saved) BETWEEN 7 AND 18 AS within_hours, next_opening, wait_seconds
FROM timed
