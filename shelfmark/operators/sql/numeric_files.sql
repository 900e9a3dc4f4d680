SELECT root, name, is_file, mtime FROM listed WHERE is_file AND is_digits
