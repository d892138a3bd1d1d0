"""Source schemas and I/O for CSV files, Parquet tables and incrementally appended tables."""
