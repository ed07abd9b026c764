"""Structured Streaming versions of the log jobs: ingest, running counts, dedup and hourly windows."""
