"""Whole queries over a landing folder, and the command-line jobs.

Every query function takes ``(spark, base_dir)`` where ``base_dir`` holds the
landing tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""
