SELECT DISTINCT name, stem, spelling AS extension,
       nullif(lower(spelling), '') AS normalized_extension, trimmed AS trimmed_stem, is_digits,
       if(stem = trimmed, trimmed_value, NULL) AS product_id
FROM listed
