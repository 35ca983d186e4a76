"""Disk reliability queries: failure rates, lifetimes, warning signs and predictions."""

from pyspark.sql import DataFrame, SparkSession

from platterwatch.models import (
    anomalies,
    failure_odds,
    failure_risk,
    lifetimes,
    remaining_life,
)
from platterwatch.operators import disk_history, reliability, replacements
from platterwatch.plans.tables import Tables
from platterwatch.sources.scratch import create_scratch_folder


def model_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annualised failure rate of each disk model, the usual figure for comparing drives."""
    return reliability.compute_model_failure_rates(
        Tables(spark, data_dir).sized_archive()
    )


def vault_excess_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vault's observed failures with the number expected from its size and model mix."""
    return reliability.compute_vault_excess_failures(
        Tables(spark, data_dir).sized_archive()
    )


def failure_rate_by_heat_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates by temperature band and disk age, to separate the effects of heat and wear."""
    return reliability.compute_rates_by_temperature_and_age(
        Tables(spark, data_dir).sized_archive()
    )


def warning_sign_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure lift for combinations of error counters."""
    return reliability.compute_warning_sign_lift(Tables(spark, data_dir).archive())


def pre_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each failed disk's temperatures and warning signs over the two weeks before failure."""
    return disk_history.build_pre_failure_profile(Tables(spark, data_dir).archive())


def model_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each disk model's survival curve over power-on hours."""
    return lifetimes.estimate_survival_curves(
        lifetimes.build_life_table(Tables(spark, data_dir).archive())
    )


def model_lifetime_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per disk model to distinguish early failures from wear-out."""
    return lifetimes.fit_weibull(
        lifetimes.build_life_table(Tables(spark, data_dir).archive())
    )


def failure_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of temperature, age and sector errors on the odds that a reading reports a failure."""
    return failure_odds.fit_failure_odds(Tables(spark, data_dir).sized_archive())


def predict_disk_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disk's predicted failure risk and actual outcome for the last week of the archive."""
    return failure_risk.backtest(
        Tables(spark, data_dir).archive(),
        f"{create_scratch_folder(spark, 'risk')}/model",
    )


def disk_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per disk and day from its SMART attributes, relative to its disk model."""
    return anomalies.score_anomalies(Tables(spark, data_dir).sized_archive())


def disk_replacement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each failed disk's time to replacement in its vault, and identify disks not yet replaced."""
    return replacements.match_replacements(Tables(spark, data_dir).archive())


def remaining_disk_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each working disk's remaining power-on hours, with an 80% prediction interval."""
    return remaining_life.estimate_remaining_life(Tables(spark, data_dir).archive())


def spare_disk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast failures and required spares per disk model for the next 30 days."""
    return remaining_life.estimate_spares(remaining_disk_life(spark, data_dir))
