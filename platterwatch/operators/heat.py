"""Fleet temperature analysis: subtotals, hottest disks, shifts over time and thresholds."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    grouping_id,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_millis,
)

from platterwatch.functions.days import event_date
from platterwatch.functions.moments import (
    EXACT_DECIMAL_TYPE,
    merge_moments,
    temperature_summary,
)
from platterwatch.operators.common import (
    filter_complete_readings,
    filter_not_null,
    top_n_per_group,
)
from platterwatch.operators.histograms import (
    build_histogram,
    median,
    quantile,
    with_moments,
    with_cumulative_weights,
)
from platterwatch.operators.windows import THREE_DAYS, WINDOW_KEYS, Windows
from platterwatch.schemas import TEMPERATURE

# The grains of a cube over (vault_id, model), in the order of Spark's grouping id.
_GRAINS = ("vault_model", "vault", "model", "fleet")


def aggregate_daily_temperatures(readings: DataFrame) -> DataFrame:
    """Compute the temperature ``count``, ``total`` and ``mean_s194`` per vault and day."""
    return (
        filter_not_null(readings, "event_time", "vault_id", TEMPERATURE)
        .groupBy("vault_id", event_date())
        .agg(F.count("*").alias("count"), F.sum(TEMPERATURE).alias("total"))
        .withColumn("mean_s194", col("total") / col("count"))
    )


def compute_temperature_subtotals(
    readings: DataFrame, windows: Windows = THREE_DAYS
) -> DataFrame:
    """Compute temperature statistics and the exact median by vault and model, by each alone, and fleet-wide.

    The cube is built from a histogram, so the readings are not replicated for each grain.
    """
    windowed = windows.assign(
        filter_complete_readings(readings), unix_millis("event_time")
    )
    histogram = build_histogram(
        windowed, [*WINDOW_KEYS, "vault_id", "model"], TEMPERATURE
    )
    base_keys = [*WINDOW_KEYS, TEMPERATURE]
    cube = histogram.groupingSets(
        [
            [*base_keys, *dimensions]
            for dimensions in (("vault_id", "model"), ("vault_id",), ("model",), ())
        ],
        *base_keys,
        "vault_id",
        "model",
    ).agg(
        F.sum("weight").alias("weight"),
        lit(list(_GRAINS))[grouping_id().cast("int")].alias("grain"),
    )
    keys = [*WINDOW_KEYS, "grain", "vault_id", "model"]
    return (
        with_moments(with_cumulative_weights(cube, keys, TEMPERATURE), TEMPERATURE)
        .groupBy(*keys)
        .agg(*merge_moments(), median(TEMPERATURE).alias("median_s194"))
        .select(*keys, *temperature_summary(), "median_s194")
    )


def find_hottest_disks(
    readings: DataFrame, windows: Windows = THREE_DAYS, top_n: int = 10
) -> DataFrame:
    """Find the ``top_n`` hottest disks per window and vault, with the time each first reached its peak."""
    filtered = filter_not_null(
        readings, "event_time", "vault_id", "serial_number", TEMPERATURE
    )
    keys = [*WINDOW_KEYS, "vault_id"]
    # Pack temperature and inverted event time into one decimal, since a max over a struct would sort all readings.
    offset = lit(Decimal(10**19))
    multiplier = lit(Decimal(2 * 10**19))
    packed_max = F.max(
        col(TEMPERATURE) * multiplier + (offset - unix_micros("event_time"))
    )
    inverted_time = pmod(packed_max, multiplier)
    peaks = (
        windows.assign(filtered, unix_millis("event_time"))
        .groupBy(*keys, "serial_number")
        .agg(
            ((packed_max - inverted_time) / multiplier).cast("int").alias("max_s194"),
            timestamp_micros((offset - inverted_time).cast("long")).alias("peak_time"),
        )
    )
    ranked = top_n_per_group(peaks, keys, [desc("max_s194"), "serial_number"], top_n)
    return ranked.select(*keys, "place", "serial_number", "max_s194", "peak_time")


def detect_temperature_shifts(
    readings: DataFrame, baseline_days: int = 7, alert_degrees: int = 5
) -> DataFrame:
    """Compare each vault's daily mean to a trailing baseline, setting ``alert`` on rises of ``alert_degrees`` or more."""
    baseline_window = (
        Window.partitionBy("vault_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily = aggregate_daily_temperatures(readings).withColumns(
        {
            "base_count": F.sum("count").over(baseline_window),
            "base_total": F.sum("total").over(baseline_window),
        }
    )
    count, total, base_count, base_total = (
        col(name).cast(EXACT_DECIMAL_TYPE)
        for name in ("count", "total", "base_count", "base_total")
    )
    # Cross-multiply so that a rise of exactly the threshold is not lost to rounding.
    alert = (
        total * base_count - base_total * count >= alert_degrees * count * base_count
    )
    return daily.select(
        "vault_id",
        "event_date",
        "mean_s194",
        (col("base_total") / col("base_count")).alias("baseline_s194"),
        coalesce(alert, lit(False)).alias("alert"),
    )


def compute_temperature_thresholds(
    readings: DataFrame, percentile: int = 99, min_readings: int = 30
) -> DataFrame:
    """Compute the percentile threshold ``limit_s194`` for each vault and model with at least ``min_readings``."""
    keys = ["vault_id", "model"]
    histogram = build_histogram(
        filter_not_null(readings, *keys, TEMPERATURE), keys, TEMPERATURE
    )
    return (
        with_cumulative_weights(histogram, keys, TEMPERATURE)
        .filter(col("size") >= min_readings)
        .groupBy(*keys)
        .agg(
            quantile(TEMPERATURE, percentile, 100).alias("limit_s194"),
            F.sum("weight").alias("readings"),
        )
    )
