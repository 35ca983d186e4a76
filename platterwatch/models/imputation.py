"""Imputation of missing temperatures.

Temperature is modelled as a daily vault level plus a fixed per-disk offset, which reflects the disk's
model and slot. Levels and offsets are estimated by backfitting, each as the mean residual of the other.
Both are stored as tables, so the model scales with the fleet and is applied with joins.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, zeroifnull

from platterwatch.functions.days import event_date
from platterwatch.operators.common import filter_not_null, deduplicate_readings
from platterwatch.operators.lookups import look_up
from platterwatch.schemas import PLAUSIBLE_CELSIUS, TEMPERATURE
from platterwatch.sources.scratch import materialize

_VAULT_DAY_KEYS = ["vault_id", "event_date"]
_DISK_KEYS = ["serial_number"]

# Pseudo-count that shrinks each disk's offset towards zero. It only matters for disks with few readings.
_PRIOR_READINGS = 0.5


@dataclass(frozen=True)
class TemperatureModel:
    """Fitted ``levels`` per vault and day, ``offsets`` per disk, and a fallback ``fleet_mean`` for unseen vaults."""

    levels: DataFrame
    offsets: DataFrame
    fleet_mean: float | None

    def estimate(self, readings: DataFrame) -> DataFrame:
        """Add an ``estimate_s194`` column. Requires ``vault_id``, ``event_date`` and ``serial_number``."""
        vault_means = self.levels.groupBy("vault_id").agg(
            avg("level").alias("usual_level")
        )
        level = coalesce("level", "usual_level", lit(self.fleet_mean))
        vault_days = (
            readings.select(*_VAULT_DAY_KEYS)
            .distinct()
            .join(self.levels, _VAULT_DAY_KEYS, "left")
        )
        vault_days = materialize(
            vault_days.join(vault_means, "vault_id", "left").select(
                *_VAULT_DAY_KEYS, level.alias("level")
            ),
            "levels",
        )
        enriched = look_up(
            look_up(readings, vault_days, _VAULT_DAY_KEYS),
            self.offsets,
            _DISK_KEYS,
            "left",
        )
        return enriched.select(
            *readings.columns,
            (col("level") + zeroifnull("offset")).alias("estimate_s194")
        )


def train(readings: DataFrame, num_iterations: int = 2) -> TemperatureModel:
    """Fit the model on rows with a temperature, ignoring out-of-range values from faulty sensors."""
    temperature = col(TEMPERATURE)
    valid_readings = readings.filter(temperature.between(*PLAUSIBLE_CELSIUS))
    level = avg(temperature - col("offset")).alias("level")
    offset = (F.sum(temperature - col("level")) / (count("*") + _PRIOR_READINGS)).alias(
        "offset"
    )
    offsets = None
    for _ in range(num_iterations):
        with_offset = (
            valid_readings.withColumn("offset", lit(0.0))
            if offsets is None
            else look_up(valid_readings, offsets, _DISK_KEYS)
        )
        levels = materialize(
            with_offset.groupBy(*_VAULT_DAY_KEYS).agg(level), "vault-levels"
        )
        offsets = materialize(
            look_up(valid_readings, levels, _VAULT_DAY_KEYS)
            .groupBy(*_DISK_KEYS)
            .agg(offset),
            "disk-offsets",
        )
    return TemperatureModel(levels, offsets, readings.agg(avg(temperature)).first()[0])


def impute_and_evaluate(readings: DataFrame, holdout_every: int = 10) -> DataFrame:
    """Impute all missing temperatures, plus a holdout sample of known ones for measuring the error."""
    valid_readings = filter_not_null(
        readings, "event_time", "serial_number", "vault_id"
    )
    valid_readings = materialize(
        deduplicate_readings(
            valid_readings, event_date(), "vault_id", "serial_number", TEMPERATURE
        ),
        "readings",
    )
    should_impute = col(TEMPERATURE).isNull() | (col("reading_id") % holdout_every == 0)
    estimates = train(valid_readings.filter(~should_impute)).estimate(
        valid_readings.filter(should_impute)
    )
    return estimates.select(
        "reading_id", col(TEMPERATURE).alias("actual_s194"), "estimate_s194"
    )
