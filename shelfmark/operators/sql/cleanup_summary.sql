SELECT count(DISTINCT (root, name)) AS candidates, false AS dry_run FROM listed WHERE is_candidate
