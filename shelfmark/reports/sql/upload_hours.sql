WITH timed AS (
    SELECT *,
           timezone('America/Sao_Paulo', timezone('UTC', mtime)) AS saved,
           CASE WHEN hour(saved) < 7 THEN saved::DATE + INTERVAL 7 HOUR
                WHEN hour(saved) >= 19 THEN saved::DATE + INTERVAL 31 HOUR END AS next_opening,
           coalesce(epoch_us(timezone('America/Sao_Paulo', next_opening)), epoch_us(mtime))
               - epoch_us(mtime) AS micros
    FROM valid WHERE mtime IS NOT NULL
)
SELECT isodow(saved)::INT AS local_weekday, hour(saved)::INT AS local_hour, count(*) AS files,
       count(DISTINCT product_id) AS products, sum(micros) / count(*) / 1e6 AS mean_wait_seconds
FROM timed GROUP BY ALL
