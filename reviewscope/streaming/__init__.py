"""Structured Streaming versions of the review jobs: export ingestion and running aggregates."""
