"""Structured Streaming versions of the ingest and metric jobs."""
