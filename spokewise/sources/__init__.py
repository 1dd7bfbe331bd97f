"""Data I/O: explicit schemas, CSV input, exports and Parquet tables."""
