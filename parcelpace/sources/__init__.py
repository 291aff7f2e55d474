"""Read the raw exports from Parquet tables, CSV files and zip archives."""
