"""Batch jobs: each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write take an ``output_dir``, which defaults to a new directory under the shared checkpoint
directory. The data directory is never modified unless it is also passed as the output directory.
"""
