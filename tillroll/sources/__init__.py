"""Schemas, readers and writers for CSV exports and Parquet tables."""
