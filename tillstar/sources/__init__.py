"""Data I/O: Parquet, CSV and SQLite readers, atomically published tables and shared scratch space."""
