"""Time to repair, computed by matching failed disks to their replacements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    expr,
    posexplode,
    row_number,
    struct,
    when,
)

from platterwatch.functions.days import utc_date
from platterwatch.operators.common import filter_not_null
from platterwatch.sources.scratch import materialize

_VAULT_DAY_KEYS = ["vault_id", "day"]


def match_replacements(readings: DataFrame) -> DataFrame:
    """Match each failed disk to the earliest unassigned disk that arrived in its vault on a later day, if any.

    Failures and arrivals are matched FIFO, ordered by day and serial number. No iteration is needed: the n-th failure
    gets arrival n plus an offset, the number of arrivals too early to be matched. The offset is a running maximum
    over one row per vault and day. Disks are only ever sorted within a single vault and day.
    """
    events = materialize(_get_first_events(readings), "disk-events")
    vault_window = Window.partitionBy("vault_id").orderBy("day")
    failures = count_if("is_failure")
    arrivals = count_if(~col("is_failure"))
    daily_counts = events.groupBy(*_VAULT_DAY_KEYS).agg(
        failures.alias("failures"), arrivals.alias("arrivals")
    )
    daily_counts = daily_counts.withColumns(
        {
            f"earlier_{name}": F.sum(name).over(vault_window) - col(name)
            for name in ("failures", "arrivals")
        }
    )
    surplus_arrivals = (
        col("earlier_arrivals") + col("arrivals") - col("earlier_failures")
    )
    daily_counts = daily_counts.withColumn(
        "too_early", F.max(surplus_arrivals).over(vault_window)
    )

    # Arrivals with no earlier failure, such as a vault's initial disks, never match and need no sequence number.
    candidates = events.join(daily_counts, _VAULT_DAY_KEYS).filter(
        "is_failure OR earlier_failures > 0"
    )
    rank_in_day = row_number().over(
        Window.partitionBy(*_VAULT_DAY_KEYS, "is_failure").orderBy("serial_number")
    )
    offset = when(col("is_failure"), expr("earlier_failures + too_early")).otherwise(
        col("earlier_arrivals")
    )
    numbered = candidates.select(
        "is_failure",
        "serial_number",
        *_VAULT_DAY_KEYS,
        (offset + rank_in_day).alias("number"),
    )
    failed_disks, new_disks = (
        numbered.filter(predicate).drop("is_failure")
        for predicate in ("is_failure", "NOT is_failure")
    )
    new_disks = new_disks.toDF(
        "replacement_serial", "vault_id", "replacement_date", "number"
    )
    return failed_disks.join(new_disks, ["vault_id", "number"], "left").select(
        "serial_number",
        "vault_id",
        col("day").alias("failure_date"),
        "replacement_serial",
        "replacement_date",
        datediff("replacement_date", "day").alias("wait_days"),
    )


def _get_first_events(readings: DataFrame) -> DataFrame:
    """Return the vault and day of the first reading and first failure of each disk with a valid serial number."""
    valid_readings = filter_not_null(readings, "event_time", "vault_id").filter(
        col("serial_number").rlike(r"\A[A-Z0-9_-]+\z")
    )
    event = struct("event_time", "vault_id")
    first_events = array(F.min(event), F.min(when(col("failure"), event))).alias(
        "firsts"
    )
    events = (
        valid_readings.groupBy("serial_number")
        .agg(first_events)
        .select("serial_number", posexplode("firsts"))
    )
    is_failure = (col("pos") == 1).alias("is_failure")
    day = utc_date("col.event_time").alias("day")
    return filter_not_null(events, "col").select(
        "serial_number", is_failure, "col.vault_id", day
    )
