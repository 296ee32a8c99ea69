"""Alerts and market signals from a scan of the stored tables."""
