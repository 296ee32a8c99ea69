"""Enrichment derived from the source data: duplicates, threads, topics, labels, named entities and answers."""
