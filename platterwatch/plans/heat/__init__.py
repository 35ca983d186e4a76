"""Batch and streaming queries for detecting overheating and cooling problems."""

from pyspark.sql import DataFrame, SparkSession
from platterwatch.models import forecast, imputation
from platterwatch.operators import heat, outliers, thermal_zones
from platterwatch.plans.tables import Tables
from platterwatch.sources import parquet
from platterwatch.sources.scratch import create_scratch_folder
from platterwatch.streaming import heat as live
from platterwatch.streaming import heat_failures


def fleet_temperature_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 3-day temperature statistics by vault and model, with vault and model subtotals and a fleet total."""
    return heat.compute_temperature_subtotals(Tables(spark, data_dir).archive()).drop(
        "window_days"
    )


def hottest_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten hottest disks per vault and 3-day window for inspection."""
    return heat.find_hottest_disks(Tables(spark, data_dir).sized_archive()).drop(
        "window_days"
    )


def vault_temperature_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vault's daily mean temperature with its previous week and flag possible cooling failures."""
    return heat.detect_temperature_shifts(Tables(spark, data_dir).archive())


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than three standard deviations from the other readings for the same vault and day."""
    return outliers.find_temperature_outliers(Tables(spark, data_dir).sized_archive())


def clipped_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped 3-day vault statistics that are robust to faulty sensors."""
    return outliers.compute_sigma_clipped_stats(
        Tables(spark, data_dir).sized_archive()
    ).drop("window_days")


def vault_thermal_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones of vaults that share cooling, based on correlated daily temperatures."""
    return thermal_zones.find_thermal_zones(Tables(spark, data_dir).archive())


def forecast_vault_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead forecasts and actuals of each vault's mean temperature over the last week."""
    return forecast.backtest(Tables(spark, data_dir).archive())


def impute_missing_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures, plus a 10% holdout of known values for evaluation."""
    return imputation.impute_and_evaluate(Tables(spark, data_dir).sized_archive())


def stream_approx_temperature_percentiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Stream the archive and return approximate median and tail temperatures per vault and 3-day window."""
    settings, table = Tables(spark, data_dir).new_stream("disk_readings")
    live.percentiles_job(spark, settings, table).finish()
    return parquet.read_files(spark, table, live.PERCENTILES_SCHEMA).drop("window_days")


def stream_overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and return episodes in which a disk overheated for at least three consecutive days."""
    settings, table = Tables(spark, data_dir).new_stream("disk_readings")
    live.episodes_job(spark, settings, table).finish()
    return parquet.read_files(spark, table, live.EPISODES_SCHEMA)


def stream_failures_after_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive and join each failure to the disk's high-temperature readings from the previous three days."""
    settings, table = Tables(spark, data_dir).new_stream("disk_readings")
    heat_failures.failures_after_heat_job(spark, settings, table).finish()
    return parquet.read_files(spark, table, heat_failures.MATCHES_SCHEMA)
