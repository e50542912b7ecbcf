"""Readers and writers for marketplace data: Parquet tables, output folders and SQL dumps."""
