"""Table schemas and Parquet readers and writers."""
