"""Daily fleet metrics: vault health, reporting gaps and disk turnover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    median,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
)

from platterwatch.functions.days import event_date
from platterwatch.operators.common import filter_not_null, deduplicate_readings
from platterwatch.schemas import HOT_CELSIUS, TEMPERATURE
from platterwatch.sources.scratch import materialize


def compute_daily_vault_health(
    readings: DataFrame, hot_celsius: int = HOT_CELSIUS
) -> DataFrame:
    """Count readings and total, failed and hot disks per day and vault, with the mean and maximum temperature."""
    deduplicated = deduplicate_readings(
        filter_not_null(readings, "event_time", "vault_id"),
        event_date(),
        "vault_id",
        "serial_number",
        "failure",
        TEMPERATURE,
    )
    per_disk = deduplicated.groupBy("event_date", "vault_id", "serial_number").agg(
        count("*").alias("readings"),
        bool_or("failure").alias("failed"),
        count(TEMPERATURE).alias("measured"),
        F.sum(TEMPERATURE).alias("total"),
        F.max(TEMPERATURE).alias("peak"),
    )
    has_serial = col("serial_number").isNotNull()
    return per_disk.groupBy("event_date", "vault_id").agg(
        F.sum("readings").alias("readings"),
        count_if(has_serial).alias("disks"),
        count_if(has_serial & col("failed")).alias("failed_disks"),
        count_if(has_serial & (col("peak") >= hot_celsius)).alias("hot_disks"),
        try_divide(F.sum("total"), F.sum("measured")).alias("mean_s194"),
        F.max("peak").alias("max_s194"),
    )


def find_reporting_gaps(readings: DataFrame, min_fraction: float = 0.5) -> DataFrame:
    """Find days on which a vault reported less than ``min_fraction`` of its median disk count, or no disks.

    Only days on which at least one vault reported are considered. Gaps are filled by index over those days, so
    a single reading from a reset clock does not generate decades of empty days.
    """
    daily = materialize(
        filter_not_null(readings, "event_time", "vault_id", "serial_number")
        .groupBy("vault_id", event_date())
        .agg(count_distinct("serial_number").alias("disks")),
        "vault-disks",
    )
    # The calendar has one row per day regardless of fleet size, so an unpartitioned window is safe.
    day_no = row_number().over(Window.orderBy("event_date"))
    calendar = daily.select("event_date").distinct().withColumn("day_no", day_no)
    vault_window = Window.partitionBy("vault_id")
    next_day_no = lead("day_no").over(vault_window.orderBy("day_no"))
    reported = daily.join(calendar, "event_date").select(
        "vault_id",
        "disks",
        median("disks").over(vault_window).alias("usual_disks"),
        sequence("day_no", coalesce(next_day_no - 1, "day_no")).alias(
            "until_next_report"
        ),
    )
    gap_filled = reported.select(
        "*", posexplode("until_next_report").alias("days_since", "day_no")
    ).withColumn("disks", when(col("days_since") == 0, col("disks")).otherwise(0))
    return (
        gap_filled.filter(col("disks") < col("usual_disks") * min_fraction)
        .join(calendar, "day_no")
        .select("vault_id", "event_date", "disks", "usual_disks")
    )


def compute_daily_turnover(readings: DataFrame) -> DataFrame:
    """Count the disks reporting, in service, added, and removed with or without a failure, per day.

    No disk counts as removed on the latest day, since it may still report the next day.
    """
    disk_window = Window.partitionBy("serial_number")
    disk_days = (
        filter_not_null(readings, "serial_number", "event_time")
        .groupBy("serial_number", event_date())
        .agg((count_if("failure") > 0).alias("failed"))
        .select(
            "event_date",
            (col("event_date") == F.min("event_date").over(disk_window)).alias(
                "is_first"
            ),
            (col("event_date") == F.max("event_date").over(disk_window)).alias(
                "is_last"
            ),
            bool_or("failed").over(disk_window).alias("failed"),
        )
    )
    daily = disk_days.groupBy("event_date").agg(
        count("*").alias("reporting"),
        count_if("is_first").alias("added"),
        count_if(col("is_last") & col("failed")).alias("left_failed"),
        count_if(col("is_last") & ~col("failed")).alias("left_silent"),
    )
    # Only one row per day remains, so an unpartitioned window is safe.
    date_window = Window.orderBy("event_date")
    removed_count = col("left_failed") + col("left_silent")
    is_latest = lead("event_date").over(date_window).isNull()
    return daily.select(
        "event_date",
        "reporting",
        (F.sum(col("added") - removed_count).over(date_window) + removed_count).alias(
            "in_service"
        ),
        "added",
        *(
            when(is_latest, 0).otherwise(col(name)).alias(name)
            for name in ("left_failed", "left_silent")
        ),
    )
