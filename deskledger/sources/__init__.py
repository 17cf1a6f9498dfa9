"""Reading snapshots and deltas: Parquet tables, folders of CSV files, and raw feeds stored in a table."""
