"""Lookback processing against historical readings stored in files instead of streaming state.

Streaming state is read row by row, and a single task handles all rows of a key. Files are read by a regular
batch plan, which can pre-aggregate, salt and split skewed keys.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from platterwatch.functions.days import utc_day
from platterwatch.operators.common import filter_not_null
from platterwatch.sources import parquet
from platterwatch.sources.files import Folder
from platterwatch.streaming.job import StreamSettings, keyed_batch_writer


def lookback_writer(
    due_df: DataFrame,
    lookback_start: Column,
    readings: DataFrame,
    settings: StreamSettings,
    handler: Callable[[DataFrame, DataFrame, str], None],
    in_order: bool = False,
) -> DataStreamWriter:
    """Build a writer that calls ``handler(due_rows, history, batch_key)`` whenever the stream ``due_df`` emits rows.

    ``history`` holds the ``readings`` seen so far, going back at least to the earliest ``lookback_start`` of the due
    rows. Duplicate readings within a batch are collapsed into one row with a ``count``. Each batch is stored alongside
    the checkpoint, partitioned by the day of its latest ``event_time``, so files in older partitions are never listed.
    Set ``in_order`` if due rows arrive in ``lookback_start`` order; expired files written by this run are then deleted.
    """
    spark = due_df.sparkSession
    history_dir = Folder(spark, f"{settings.checkpoint}/history")
    written_paths_by_day: dict[int, list[str]] = {}

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        max_event_day, min_lookback_day = batch_df.agg(
            F.max(utc_day("reading.event_time")), F.min("first_day")
        ).first()
        reading_counts = (
            filter_not_null(batch_df, "reading")
            .select("reading.*")
            .groupBy(*readings.columns)
            .count()
        )
        if max_event_day is not None and not history_dir.exists(
            f"{max_event_day}/{batch_key}"
        ):
            parquet.append_once(
                reading_counts, history_dir / str(max_event_day), batch_key
            )
            if in_order:
                written_paths_by_day.setdefault(max_event_day, []).append(
                    f"{max_event_day}/{batch_key}"
                )
        if min_lookback_day is not None:
            day_paths = [
                history_dir / day
                for day in history_dir.names()
                if int(day) >= min_lookback_day
            ]
            handler(
                filter_not_null(batch_df, "due").select("due.*"),
                parquet.read_files(spark, day_paths, reading_counts.schema),
                batch_key,
            )
            for day in [day for day in written_paths_by_day if day < min_lookback_day]:
                for batch_path in written_paths_by_day.pop(day):
                    history_dir.remove(batch_path)

    def stage_and_process_batch(batch_df: DataFrame, batch_key: str) -> None:
        # Stage to Parquet instead of caching: every scan of a cached batch runs one task per state partition,
        # and each task reports its state store metrics again.
        with history_dir.staging() as staging_dir:
            batch_df.write.parquet(history_dir / f"{staging_dir}/rows")
            process_batch(
                parquet.read_files(
                    spark, history_dir / f"{staging_dir}/rows", batch_df.schema
                ),
                batch_key,
            )

    combined_df = due_df.select(
        struct("*").alias("due"), utc_day(lookback_start).alias("first_day")
    ).unionByName(
        readings.select(struct("*").alias("reading")), allowMissingColumns=True
    )
    return keyed_batch_writer(combined_df, settings, stage_and_process_batch)
