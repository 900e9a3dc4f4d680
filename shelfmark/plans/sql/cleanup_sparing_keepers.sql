WITH latest AS (
    SELECT root, name, worth_keeping FROM cleanup_reviews
    WHERE worth_keeping IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY root, name ORDER BY reviewed_at DESC, worth_keeping DESC) = 1
)
SELECT root, name, is_file, mtime FROM listed LEFT JOIN latest USING (root, name)
WHERE NOT is_candidate OR worth_keeping
