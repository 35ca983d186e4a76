"""The holdout period for backtesting forecasts: the last week of data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK_DAYS = 7


def last_week_start(dates: DataFrame) -> date:
    """Return the start of the seven-day window ending on the latest date in a single-column DataFrame."""
    (max_date,) = dates.toDF("day").agg(F.max("day")).first()
    return (max_date or date(1970, 1, 1)) - timedelta(days=WEEK_DAYS - 1)
