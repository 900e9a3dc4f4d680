SELECT stem, spelling AS extension FROM listed WHERE is_file
