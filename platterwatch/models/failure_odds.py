"""Effects of temperature, age and sector errors on the odds that a reading reports a failure."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from platterwatch.operators.common import (
    filter_not_null,
    create_small_dataframe,
    deduplicate_readings,
)
from platterwatch.schemas import HOURS, PENDING, REALLOCATED, TEMPERATURE
from platterwatch.sources.scratch import materialize


def fit_failure_odds(readings: DataFrame) -> DataFrame:
    """Fit an unregularised logistic regression on all ``readings`` and return the ``coefficient`` of each ``term``.

    Temperature is measured in tens of degrees above 30 and age in units of 10,000 hours. Readings with identical
    features are aggregated into one weighted binomial observation. This preserves the likelihood and bounds the
    rows scanned per iteration by the number of distinct feature combinations rather than the number of readings.
    """
    features = {
        "temperature": (col(TEMPERATURE) - 30.0) / 10,
        "age": col(HOURS) / 10_000,
        "reallocated": (col(REALLOCATED) > 0).cast("double"),
        "pending": (col(PENDING) > 0).cast("double"),
    }
    valid_readings = filter_not_null(
        readings, "failure", TEMPERATURE, HOURS, REALLOCATED, PENDING
    )
    aggregated = materialize(
        deduplicate_readings(
            valid_readings,
            "failure",
            *(feature.alias(name) for name, feature in features.items()),
        )
        .groupBy(*features)
        .agg(
            count("*").alias("readings"),
            avg(col("failure").cast("double")).alias("label"),
        ),
        "failure-odds",
    )
    reading_count = aggregated.agg(F.sum("readings")).first()[0] or 0
    coefficients = [None] * (len(features) + 1)
    if reading_count:
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="readings", tol=1e-8, maxIter=30
        )
        model = regression.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                aggregated
            )
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    rows = [
        (name, coefficient, reading_count)
        for name, coefficient in zip(("intercept", *features), coefficients)
    ]
    return create_small_dataframe(
        readings.sparkSession, rows, "term string, coefficient double, readings bigint"
    )
