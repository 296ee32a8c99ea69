"""Spark jobs that ingest, merge and analyse real-estate listings and related community posts."""

__version__ = "0.1.0"
