WITH held AS (
    SELECT lower(spelling) AS extension, count(*) AS files,
           count(DISTINCT spelling) AS spellings, count(DISTINCT product_id) AS products
    FROM valid GROUP BY ALL
),
won AS (SELECT coalesce(extension, '') AS extension, count(*) AS wins FROM winners GROUP BY ALL)
SELECT held.*, coalesce(wins, 0) AS winners,
       coalesce(wins, 0) / (SELECT count(*) FROM winners) AS catalog_share
FROM held LEFT JOIN won USING (extension)
