"""Scale a job's parallelism to its input row count.

Spark sizes tasks by core count and compressed bytes, and caps shuffle partitions at a fixed number. A reading
takes about 20 bytes in a file or a shuffle, but hundreds in the hash tables and sorts of a job that keeps a row per
reading or per disk and day. Such jobs must size their tasks by row count.
"""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000

# A shuffle has one block per map/reduce task pair, so beyond this cap tasks get larger instead and spill if needed.
MAX_PARTITIONS = 20_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLED_ROW_BYTES = 16


def get_tuned_session(table: DataFrame) -> SparkSession:
    """Return a session that scans and shuffles a stored ``table`` with at most about ``ROWS_PER_TASK`` rows per task.

    It inherits the configuration of the table's session, which is not modified. Re-read the table through the
    returned session so that downstream transformations use the tuned settings.
    """
    spark = table.sparkSession
    target_partitions = min(math.ceil(table.count() / ROWS_PER_TASK), MAX_PARTITIONS)
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    if target_partitions <= min(cores, shuffle_partitions):
        return spark
    tuned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - tuned_session.conf.getAll.items():
        tuned_session.conf.set(key, value)
    for key, default in (
        (_MIN_SCAN_PARTITIONS_SETTING, cores),
        (_SHUFFLE_PARTITIONS_SETTING, shuffle_partitions),
        (_AQE_INITIAL_PARTITIONS_SETTING, shuffle_partitions),
    ):
        tuned_session.conf.set(
            key, max(target_partitions, int(spark.conf.get(key, None) or default))
        )
    # Adaptive query execution (AQE) would otherwise coalesce the partitions again.
    tuned_session.conf.set(
        _ADVISORY_PARTITION_SIZE_SETTING, ROWS_PER_TASK * _SHUFFLED_ROW_BYTES
    )
    return tuned_session
