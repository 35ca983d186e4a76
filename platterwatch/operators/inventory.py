"""The latest known state of each disk, as an aggregate that can be merged in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from platterwatch.operators.common import filter_not_null
from platterwatch.schemas import HOURS, TEMPERATURE

ATTRIBUTES = ("model", "vault_id", HOURS, TEMPERATURE)


def build_disk_states(readings: DataFrame) -> DataFrame:
    """Build one state row per disk, versioning each attribute with its source reading's timestamps and ID."""
    version_cols = ("event_time", "received_at", "reading_id")
    versioned_attributes = [
        when(
            col(name).isNotNull(), struct(*version_cols, col(name).alias("value"))
        ).alias(name)
        for name in ATTRIBUTES
    ]
    return merge_states(
        filter_not_null(readings, "serial_number", "event_time").select(
            "serial_number",
            col("event_time").alias("first_seen"),
            col("event_time").alias("last_seen"),
            *versioned_attributes,
            when(col("failure"), col("event_time")).alias("failed_at"),
        )
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge each disk's states. The merge is order-independent and idempotent, and nulls never overwrite values."""
    return states.groupBy("serial_number").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(F.max(name).alias(name) for name in ATTRIBUTES),
        F.min("failed_at").alias("failed_at"),
    )


def extract_current_values(states: DataFrame) -> DataFrame:
    """Replace each versioned attribute struct with its value."""
    return states.withColumns({name: col(name).value for name in ATTRIBUTES})
