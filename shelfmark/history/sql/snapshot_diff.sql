WITH earlier AS (SELECT n + 1 AS n, root, name, mtime AS old_mtime, true AS was FROM usable_files),
later AS (SELECT n, root, name, mtime AS new_mtime, true AS still FROM usable_files)
SELECT snapshot_id, root, name,
       CASE WHEN was AND still THEN 'modified' WHEN was THEN 'removed' ELSE 'added' END AS action,
       old_mtime, new_mtime
FROM (SELECT * FROM earlier FULL JOIN later USING (n, root, name)) JOIN usable USING (n)
WHERE n > 1 AND (was IS NULL OR still IS NULL OR old_mtime IS DISTINCT FROM new_mtime)
