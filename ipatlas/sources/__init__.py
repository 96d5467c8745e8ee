"""Readers and writers for Parquet tables, ZIP archives, dated folders, database tables and persisted job state."""
