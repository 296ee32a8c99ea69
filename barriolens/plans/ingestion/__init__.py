"""Ingest raw JSON files into staged CSV files or directly into the target tables."""
