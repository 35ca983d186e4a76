"""Live leaderboard of the top ten vaults by peak daily failure count since the stream began."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.functions.disks import format_disks
from platterwatch.operators import failures
from platterwatch.operators.failures import VAULT_DAY_KEYS
from platterwatch.schemas import READING_FIELDS
from platterwatch.sources.keyed import KeyedTable
from platterwatch.sources.scratch import cached
from platterwatch.sources.versioned import VersionedTable
from platterwatch.streaming.inputs import stream_readings
from platterwatch.streaming.job import StreamJob, StreamSettings, keyed_batch_writer


def leaderboard_job(
    spark: SparkSession, settings: StreamSettings, target: str, feed: str = "archive"
) -> StreamJob:
    """Build a job that overwrites ``<target>/board`` whenever failures arrive, regardless of lateness.

    ``<target>/failures`` holds daily failure counts per disk. Counts only increase, so the new leaderboard can only
    contain days from the previous leaderboard or the current batch. No other days are read.
    """
    readings = (
        stream_readings(spark, settings, feed).filter("failure").select(*READING_FIELDS)
    )
    history_table = KeyedTable(
        spark, f"{target}/failures", failures.add_up, "event_date", live=True
    )
    leaderboard_table = VersionedTable(spark, f"{target}/board", live=True)
    history_table.stored.create(failures.count_disk_failures(readings))
    leaderboard_table.create(_build_leaderboard(history_table.read()))

    def update_leaderboard(batch_df: DataFrame, batch_key: str) -> None:
        new_failures = failures.count_disk_failures(batch_df)
        with cached(new_failures):
            if new_failures.count():
                history_table.upsert(new_failures, batch_key)
                candidate_keys = new_failures.select(*VAULT_DAY_KEYS).union(
                    leaderboard_table.read().select(*VAULT_DAY_KEYS)
                )
                history = history_table.stored.read(
                    history_table.stored.partitions_of(candidate_keys)
                )
                leaderboard_table.replace(
                    _build_leaderboard(
                        failures.add_up(
                            history.join(candidate_keys, [*VAULT_DAY_KEYS], "semi")
                        )
                    )
                )

    return StreamJob(
        spark,
        "leaderboard",
        settings,
        keyed_batch_writer(readings, settings, update_leaderboard),
    )


def _build_leaderboard(disk_failures: DataFrame) -> DataFrame:
    peak_days = failures.find_peak_days(
        failures.sum_failures_by_vault(disk_failures), keys=()
    )
    return failures.collect_failed_disks(
        disk_failures, failures.rank_vaults(peak_days, keys=())
    )


def read_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    """Read the current leaderboard, with one row per rank."""
    leaderboard = (
        VersionedTable(spark, f"{path}/board")
        .read()
        .withColumnRenamed("event_date", "peak_date")
    )
    return leaderboard.select(
        "place",
        "vault_id",
        "peak_date",
        "failures",
        format_disks("disks").alias("disks"),
    )
