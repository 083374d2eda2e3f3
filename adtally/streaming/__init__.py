"""Structured Streaming versions of the fact, audit and ingest jobs."""
