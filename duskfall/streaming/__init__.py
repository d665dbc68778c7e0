"""Incremental ingest of raw episode files into the bronze table."""
