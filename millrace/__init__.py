"""Ingest streams of nested JSON events into analysis-ready tables and monitor the ingestion jobs."""

__version__ = "0.1.0"
