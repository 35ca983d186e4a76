"""Batch and streaming analytics for hard-disk health telemetry on Apache Spark."""

__version__ = "0.2.0"
