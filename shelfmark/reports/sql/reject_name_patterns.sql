SELECT regexp_replace(regexp_replace(stem, '[0-9]+', '9', 'g'), '[\pL\pM]+', 'a', 'g') AS pattern,
       lower(spelling) AS extension,
       count(*) AS files, count(DISTINCT root) AS roots, min(name) AS example
FROM rejects GROUP BY ALL
