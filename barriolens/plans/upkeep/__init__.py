"""Table maintenance: data quality checks and cleanup."""
