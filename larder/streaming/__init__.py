"""Incremental ingestion with Structured Streaming (file sources, foreachBatch merges)."""
