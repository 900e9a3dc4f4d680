SELECT root, name, is_file, mtime FROM listed WHERE NOT is_candidate
