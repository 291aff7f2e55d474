"""Storage layer: scratch space, typed Parquet tables and export to external stores."""
