"""Metrics, rankings and trends for community posts."""
