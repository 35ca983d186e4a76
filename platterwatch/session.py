"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, which enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The Spark UI opens a port, so it is opt-in.
    "spark.ui.enabled": "false",
    # Several streaming jobs need more generated classes than the default 100, and would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "platterwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. The master and resource sizing are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_CONFIG, **(settings or {})})
        .getOrCreate()
    )
