SELECT DISTINCT root, name, if(is_digits, 'bad_key', 'non_numeric') AS reason,
       is_candidate AS removable
FROM snapshots WHERE is_file AND product_id IS NULL
