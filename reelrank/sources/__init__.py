"""Data I/O: explicit schemas, delimited files, Parquet tables and scratch storage."""
