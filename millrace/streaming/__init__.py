"""Structured Streaming jobs: ingestion, deduplication and incremental table updates."""
