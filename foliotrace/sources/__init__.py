"""Data I/O: table schemas, CSV ingestion, shared scratch storage and restart-safe tables."""
