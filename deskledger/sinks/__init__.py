"""Writing tables as CSV, JSON or Parquet files, and publishing them in the catalog."""
