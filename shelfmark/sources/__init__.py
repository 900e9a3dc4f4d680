"""I/O for Parquet files, published tables, filesystem folders and SQL databases."""
