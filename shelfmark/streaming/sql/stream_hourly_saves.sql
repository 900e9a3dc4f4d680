SELECT *,
       hour(timezone('America/Sao_Paulo', timezone('UTC', hour_start))) BETWEEN 7 AND 18
           AS within_hours
FROM (
    SELECT date_trunc('hour', mtime) AS hour_start, count(DISTINCT (root, name, mtime)) AS versions
    FROM snapshot_valid WHERE mtime IS NOT NULL GROUP BY ALL
)
