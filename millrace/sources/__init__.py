"""Readers for Parquet tables, catalog tables and CSV landing directories."""
