"""Load CSV exports into typed Parquet tables."""
