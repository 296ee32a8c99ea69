"""Listing change history, derived from consecutive sightings."""
