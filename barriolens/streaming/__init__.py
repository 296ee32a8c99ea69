"""Incremental jobs built on Structured Streaming.

Each job reads one table's Parquet files as a stream, processes any new files, and stops.
Rerun it with the same ``output_dir`` to resume, or set ``every_seconds`` to keep it running.
"""
