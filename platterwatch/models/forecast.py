"""One-day-ahead forecasts of each vault's mean temperature.

Vault temperature drifts with room temperature and is mean-reverting. A single linear model, shared by all
vaults, predicts the daily change from the gaps between the last observed day and the vault's moving averages.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, lag, lit, unix_date, when

from platterwatch.functions.days import event_date
from platterwatch.models.holdout import last_week_start
from platterwatch.operators.common import filter_not_null
from platterwatch.schemas import PLAUSIBLE_CELSIUS, TEMPERATURE
from platterwatch.sources.scratch import materialize

_AVERAGED_DAYS = (2, 7, 28)
_FEATURE_COLUMNS = [f"towards_{days}_day_mean" for days in _AVERAGED_DAYS]


def build_daily_examples(readings: DataFrame) -> DataFrame:
    """Build one row per vault and day, excluding its first day, with features from earlier days only.

    Features are derived from each day's ``level``: the mean temperature excluding out-of-range sensor values.
    """
    valid_temperature = when(
        col(TEMPERATURE).between(*PLAUSIBLE_CELSIUS), col(TEMPERATURE)
    )
    vault_days = (
        filter_not_null(readings, "event_time", "vault_id", TEMPERATURE)
        .groupBy("vault_id", event_date())
        .agg(
            avg(TEMPERATURE).alias("actual_s194"),
            coalesce(avg(valid_temperature), avg(TEMPERATURE)).alias("level"),
        )
    )
    vault_window = Window.partitionBy("vault_id").orderBy(unix_date("event_date"))
    last_level = lag("level").over(vault_window)
    mean_reversion_features = [
        coalesce(
            avg("level").over(vault_window.rangeBetween(-days, -1)) - last_level,
            lit(0.0),
        ).alias(name)
        for days, name in zip(_AVERAGED_DAYS, _FEATURE_COLUMNS)
    ]
    examples = vault_days.select(
        "vault_id",
        "event_date",
        "actual_s194",
        lag("actual_s194").over(vault_window).alias("previous_s194"),
        last_level.alias("last_level"),
        (col("level") - last_level).alias("change"),
        *mean_reversion_features,
    )
    return filter_not_null(examples, "previous_s194")


def train(examples: DataFrame) -> PipelineModel:
    """Fit the daily change. An all-zero pseudo-observation makes a model trained on empty input predict no change."""
    pseudo_example = examples.sparkSession.range(1, numPartitions=1).select(
        *[lit(0.0)] * (len(_FEATURE_COLUMNS) + 1)
    )
    stages = [
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
        LinearRegression(labelCol="change", solver="normal", regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(
        examples.select("change", *_FEATURE_COLUMNS).union(pseudo_example)
    )


def backtest(readings: DataFrame) -> DataFrame:
    """Train on data before the last week, and return a one-day-ahead forecast for each day of that week."""
    examples = materialize(build_daily_examples(readings), "vault-days")
    valid_readings = filter_not_null(readings, "vault_id", TEMPERATURE)
    in_test_week = col("event_date") >= lit(
        last_week_start(valid_readings.select(event_date()))
    )
    predictions = train(examples.filter(~in_test_week)).transform(
        examples.filter(in_test_week)
    )
    forecast = (col("last_level") + col("prediction")).alias("forecast_s194")
    return predictions.select(
        "vault_id", "event_date", "actual_s194", "previous_s194", forecast
    )
