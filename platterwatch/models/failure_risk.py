"""Predict the probability that a disk fails within the next seven days from its history.

History is bucketed into weeks aligned to the forecast start. Each week that a disk survived is one
example, labelled by whether the disk failed in the following week.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    least,
    lit,
    ln,
    log1p,
    pmod,
    when,
)

from platterwatch.functions.days import utc_date
from platterwatch.models.holdout import WEEK_DAYS, last_week_start
from platterwatch.operators.common import filter_not_null
from platterwatch.schemas import ERROR_COUNTERS, HOURS, PLAUSIBLE_CELSIUS, TEMPERATURE
from platterwatch.sources.scratch import materialize

_RECENT_DAYS = 3
_NON_FEATURE_COLUMNS = ("serial_number", "week", "failed")


def build_weekly_examples(readings: DataFrame, forecast_start: date) -> DataFrame:
    """Build one feature row per disk and ``week``, for weeks before both ``forecast_start`` and its first failure.

    Week -1 is the most recent. Features use only data up to the end of their week; ``failed`` is the label.
    """
    day_offset = datediff(utc_date("event_time"), lit(forecast_start))
    weekday = pmod(day_offset, lit(WEEK_DAYS))
    is_early_in_week = weekday < WEEK_DAYS - _RECENT_DAYS
    counter_aggs = []
    for counter, name in ERROR_COUNTERS.items():
        value = col(name).cast("double")
        counter_aggs += [
            F.max(value).alias(counter),
            F.min(value).alias(f"{counter}_low"),
            F.max(when(is_early_in_week, value)).alias(f"{counter}_early"),
        ]
    disk_weeks = (
        filter_not_null(readings, "serial_number", "event_time")
        .groupBy("serial_number", floor(day_offset / WEEK_DAYS).alias("week"))
        .agg(
            bool_or("failure").alias("failure"),
            avg(
                when(col(TEMPERATURE).between(*PLAUSIBLE_CELSIUS), col(TEMPERATURE))
            ).alias("degrees"),
            F.max(HOURS).alias("hours"),
            F.max(weekday).alias("last_weekday"),
            *counter_aggs,
        )
    )
    failure_week = F.min(when(col("failure"), col("week"))).over(
        Window.partitionBy("serial_number")
    )
    week = col("week")
    features = [
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in _build_features().items()
    ]
    return (
        disk_weeks.withColumn("failure_week", failure_week)
        .filter(week < least("failure_week", lit(0)))
        .withColumn("failed", col("failure_week").eqNullSafe(week + 1))
        .select(*_NON_FEATURE_COLUMNS, *features)
    )


def _build_features() -> dict[str, Column]:
    """Return the feature expressions, scaled so that zero is a reasonable default for missing values."""

    def log_scale(count: Column) -> Column:
        return log1p(greatest(count, lit(0)))

    features = {
        "heat": (col("degrees") - 30) / 10,
        "age": col("hours") / 10_000 - 1,
        "log_age": when(col("hours") > 0, ln(col("hours") / 10_000)),
        "days_unheard": WEEK_DAYS - 1 - col("last_weekday"),
    }
    rising_flags = []
    for counter in ERROR_COUNTERS:
        recent_growth = col(counter) - coalesce(f"{counter}_early", f"{counter}_low")
        features[f"{counter}_level"] = log_scale(col(counter))
        features[f"{counter}_growth"] = log_scale(col(counter) - col(f"{counter}_low"))
        features[f"{counter}_recent_growth"] = log_scale(recent_growth)
        rising_flags.append(recent_growth > 0)
    return {**features, "any_rising": greatest(*rising_flags)}


def train(examples: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on weeks whose label is known before the forecast, and save it to a new folder."""
    feature_columns = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    training_examples = examples.filter(col("week") < -1).select(
        col("failed").cast("double").alias("label"), *feature_columns
    )
    # One pseudo-observation per class keeps the fit finite when the training data is empty or has a single class.
    pseudo_labels = examples.sparkSession.range(2, numPartitions=1)
    pseudo_examples = pseudo_labels.select(
        col("id").cast("double"), *[lit(0.0)] * len(feature_columns)
    )
    stages = [
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4, predictionCol="risk"
        ),
    ]
    Pipeline(stages=stages).fit(training_examples.union(pseudo_examples)).save(
        model_path
    )


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Load the saved model and predict ``risk`` for each disk that reported in the last week."""
    return PipelineModel.load(model_path).transform(examples.filter(col("week") == -1))


def backtest(readings: DataFrame, model_path: str) -> DataFrame:
    """Train on data before the last week, and return each disk's predicted ``risk`` and actual ``failed`` label."""
    forecast_start = last_week_start(
        filter_not_null(readings, "serial_number").select(utc_date("event_time"))
    )
    examples = materialize(
        build_weekly_examples(readings, forecast_start), "disk-weeks"
    )
    train(examples, model_path)
    return score(examples, model_path).select("serial_number", "risk", "failed")
