"""Jobs that inspect archives and raw data directories."""
