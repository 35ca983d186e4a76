"""Fleet queries: vault and disk inventory, disk movement and inactivity."""

from pyspark.sql import DataFrame, SparkSession
from platterwatch.models import clusters
from platterwatch.operators import disk_history, fleet, population, vault_exchange
from platterwatch.plans.tables import Tables
from platterwatch.sources.scratch import create_scratch_folder
from platterwatch.streaming import disks


def vault_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperatures and failures per vault and day."""
    return fleet.compute_daily_vault_health(Tables(spark, data_dir).sized_archive())


def vault_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a vault had no readings or reported fewer than half of its usual disks."""
    return fleet.find_reporting_gaps(Tables(spark, data_dir).sized_archive())


def daily_fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily disk additions and removals, separating failures from removals with no reported failure."""
    return fleet.compute_daily_turnover(Tables(spark, data_dir).sized_archive())


def power_on_hours_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute power-on hours quartiles per vault over 1-, 3- and 23-day windows."""
    return population.compute_age_quartiles(Tables(spark, data_dir).sized_archive())


def vault_exchange_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vaults connected by moved disks, to trace how far a faulty batch may have spread."""
    return vault_exchange.find_exchange_groups(Tables(spark, data_dir).archive())


def disk_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disks with an inconsistent history: multiple models, activity after failure, or decreasing power-on hours."""
    return disk_history.find_inconsistent_disks(Tables(spark, data_dir).sized_archive())


def stuck_temperature_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least a week in which a disk's sensor reported a constant temperature."""
    return disk_history.find_stuck_sensors(Tables(spark, data_dir).sized_archive())


def filled_disk_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily temperature series for each disk, interpolating gaps of up to a week."""
    return disk_history.interpolate_daily_temperatures(
        Tables(spark, data_dir).sized_archive()
    )


def cluster_disk_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group disks into six clusters by temperature, age and wear for maintenance planning."""
    return clusters.cluster_disks(Tables(spark, data_dir).archive())


def stream_disk_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a live inventory and return the latest known state of each disk."""
    settings, table = Tables(spark, data_dir).new_stream("disk_readings")
    disks.inventory_job(spark, settings, table).catch_up()
    return disks.read_inventory(spark, table)


def stream_silent_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return alerts for disks inactive for over three days, including when reporting resumed."""
    settings, output_dir = Tables(spark, data_dir).new_stream("disk_readings")
    disks.silence_job(spark, settings, output_dir).catch_up()
    return disks.read_silences(spark, output_dir)
