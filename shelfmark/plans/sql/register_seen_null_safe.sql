WITH seen AS (SELECT DISTINCT *, true AS has_file FROM pairs),
held AS (SELECT *, true AS has_row FROM seen_catalog)
SELECT coalesce(c.product_id, s.product_id) AS product_id,
       coalesce(c.extension, s.extension) AS extension,
       if(has_file, TIMESTAMP '2024-03-11 12:00:00', updated_at) AS updated_at,
       CASE WHEN has_file AND has_row THEN 'update'
            WHEN has_file THEN 'insert'
            ELSE 'unchanged' END AS action
FROM held c FULL JOIN seen s
  ON c.product_id = s.product_id AND c.extension IS NOT DISTINCT FROM s.extension
