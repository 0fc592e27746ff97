"""Readers and writers: CSV, Parquet, JSON Lines, bulk NDJSON and file listings."""
