"""Reports and dashboard views of the listing market."""
