"""Predefined queries: each takes a Spark session and a data directory, runs a job end to end, and returns its result.

The directory contains ``disk_readings``, ``csv_lines``, ``raw_messages``, ``clean_messages`` and
``result_messages``, each as ``<name>.parquet``. Intermediate output is written to a new scratch directory
under ``spark.checkpoint.dir``. Most queries have an accompanying ``.sql`` file with the equivalent DuckDB query.
"""
