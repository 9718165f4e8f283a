"""I/O for CSV exports, Parquet tables, incremental batch tables and shared scratch storage."""
