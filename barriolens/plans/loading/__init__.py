"""Load staged CSV files into the target tables."""
