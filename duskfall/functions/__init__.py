"""Column-level helpers: strict and canonical JSON, payload compaction, event times."""
