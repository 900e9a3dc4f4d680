-- Listing entries with the parts of their names and the verdicts on them.
WITH split AS (
    SELECT *,
           contains(ltrim(name, '.'), '.') AS splits,
           if(splits, string_split(name, '.')[-1], '') AS spelling,
           if(splits, name[1:length(name) - length(spelling) - 1], name) AS stem,
           regexp_replace(
               stem, '^[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+|[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]+\z', '', 'g'
           ) AS trimmed
    FROM (${entries})
)
SELECT *,
       regexp_full_match(stem, '[${digits}]+') AS is_digits,
       is_file AND NOT regexp_full_match(trimmed, '[${digits}]+') AS is_candidate,
       CASE WHEN regexp_full_match(trimmed, '[0-9]+') THEN try_cast(trimmed AS BIGINT)
            WHEN regexp_full_match(trimmed, '[${decimals}]+')
            THEN try_cast(translate(trimmed, '${decimals}', '${decimal_values}') AS BIGINT)
       END AS trimmed_value,
       if(is_file AND stem = trimmed, trimmed_value, NULL) AS product_id
FROM split
