"""Incremental ingest and continuously updated job results (Structured Streaming)."""
