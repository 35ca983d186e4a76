"""Validate statistical models against brute-force fits and ML models on held-out data."""

import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from platterwatch.models import (
    anomalies,
    clusters,
    failure_odds,
    failure_risk,
    forecast,
    imputation,
    lifetimes,
)
from platterwatch.models.remaining_life import estimate_remaining_life, estimate_spares
from platterwatch.plans.tables import Tables
from platterwatch.schemas import HOURS, PENDING, REALLOCATED, TEMPERATURE
from tests import awkward
from tests.builders import (
    day_timestamp,
    failed,
    make_df,
    make_reading,
    collect_sorted_rows,
)

LAST_WEEK_START = day_timestamp(40)


@pytest.fixture(scope="module")
def archive(spark, data_root) -> DataFrame:
    return Tables(spark, f"{data_root}/sf0.1").archive()


@pytest.fixture(scope="module")
def small_archive(spark, data_root) -> DataFrame:
    return Tables(spark, f"{data_root}/sf0.01").archive()


@pytest.fixture(scope="module")
def awkward_archive(spark, tmp_path_factory) -> DataFrame:
    return Tables(
        spark, awkward.write_tables(tmp_path_factory.mktemp("awkward"))
    ).archive()


def to_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.set_index(list(index_cols), verify_integrity=True).sort_index()
        if index_cols
        else pdf
    )


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_lifetime_readings(
    model: str, serial: str, entry_hours: int, exit_hours: int, has_failed: bool
) -> list[dict]:
    return [
        make_reading(1, serial, model=model, hours=entry_hours),
        make_reading(2, serial, model=model, hours=exit_hours, failure=has_failed),
    ]


def sample_weibull_lifetimes(
    shape: float, scale: float, num_disks: int
) -> list[tuple[int, int, bool]]:
    rng, samples = random.Random(4), []
    while len(samples) < num_disks:
        entry_hours = rng.randrange(1, 9000)
        lifetime = math.ceil(rng.weibullvariate(scale, shape))
        if lifetime > entry_hours:
            samples.append(
                (
                    entry_hours,
                    min(lifetime, entry_hours + 3000),
                    lifetime <= entry_hours + 3000,
                )
            )
    return samples


def weibull_log_likelihood(
    samples: list[tuple[int, int, bool]], shape: float, scale: float
) -> float:
    entry_hours, exit_hours, has_failed = np.array(samples, dtype=float).T
    log_hazard = math.log(shape / scale) + (shape - 1) * np.log(exit_hours / scale)
    return (
        has_failed * log_hazard
        - (exit_hours / scale) ** shape
        + (entry_hours / scale) ** shape
    ).sum()


def test_weibull_fit_maximises_log_likelihood(spark):
    samples_by_model = {
        "early": sample_weibull_lifetimes(0.6, 8000, 400),
        "worn": sample_weibull_lifetimes(3.0, 9000, 400),
        "cliff": [(10, 5000, True), (10, 5001, True), (10, 4000, False)],
        "infant": [(1, 2, True), (1, 2, True), (1, 80_000, False)],
        "one failure": [(10, 50, True), (10, 60, False), (70, 70, True)],
    }
    rows = [
        row
        for model, samples in samples_by_model.items()
        for n, sample in enumerate(samples)
        for row in make_lifetime_readings(model, str(n), *sample)
    ]
    rows += [
        *rows[:50],
        make_reading(1, "0", model="worn", hours=0),
        failed(1, "1", model="worn", hours=None),
    ]
    fits = to_pandas(
        lifetimes.fit_weibull(lifetimes.build_life_table(make_df(spark, rows))), "model"
    )

    assert fits["shape"].to_dict() == pytest.approx(
        {"early": 0.6, "worn": 3.0, "cliff": 10, "infant": 0.1}, abs=0.35
    )
    multipliers = (0.3, 0.9, 0.9999, 1, 1.0001, 1.1, 3)
    for model, (num_disks, num_failures, shape, scale) in fits.iterrows():
        samples = samples_by_model[model]
        grid_log_likelihoods = [
            weibull_log_likelihood(samples, np.clip(shape * a, 0.1, 10), scale * b)
            for a in multipliers
            for b in multipliers
        ]
        assert (num_disks, num_failures) == (
            len(samples),
            sum(has_failed for *_, has_failed in samples),
        )
        assert (
            weibull_log_likelihood(samples, shape, scale)
            >= max(grid_log_likelihoods) - 1e-10
        )


def test_remaining_life_decreases_with_age_and_rare_models_fall_back_to_fleet_curve(
    spark,
):
    rows = [
        row
        for n, sample in enumerate(sample_weibull_lifetimes(3.0, 9000, 1500))
        for row in make_lifetime_readings("M", str(n), *sample)
    ]
    rows += [
        make_reading(30, "YOUNG", hours=1000),
        make_reading(30, "OLD", hours=9000),
        make_reading(30, "RARE", model="X", hours=None),
    ]
    rows += [failed(29, "BROKEN"), make_reading(30, "BROKEN")]
    estimates = to_pandas(
        estimate_remaining_life(make_df(spark, rows)), "serial_number"
    )

    assert estimates.model_weight[["OLD", "RARE", "YOUNG"]].tolist() == pytest.approx(
        [1, 0, 1], abs=0.05
    )
    assert "BROKEN" not in estimates.index
    for serial, age in (("RARE", 0), ("YOUNG", 1000), ("OLD", 9000)):
        expected = [
            9000 * ((age / 9000) ** 3 - math.log(1 - quantile)) ** (1 / 3) - age
            for quantile in (0.1, 0.5, 0.9)
        ]
        assert estimates.filter(like="remaining").loc[serial].tolist() == pytest.approx(
            expected, rel=0.15
        )


def test_expected_failures_match_holdout_period(archive):
    is_before_cutoff = col("event_time") < lit(day_timestamp(33))
    estimates_df = estimate_remaining_life(
        archive.where(is_before_cutoff), horizon_days=14
    ).persist()
    observed_failures = estimates_df.join(
        archive.where(~is_before_cutoff & col("failure")), "serial_number", "semi"
    ).count()
    spares = to_pandas(estimate_spares(estimates_df))
    estimates_df.unpersist()
    assert spares.expected_failures.sum() == pytest.approx(observed_failures, rel=0.15)
    assert (spares.expected_failures <= spares.spares).all() and (
        spares.spares <= spares.working_disks
    ).all()


def test_future_dated_reading_does_not_drop_or_deactivate_disks(spark):
    rows = [
        *make_lifetime_readings("M", "BROKEN", 10, 50, True),
        make_reading(20, "A"),
        make_reading(20, "B"),
    ]
    rows += [make_reading(14, "C"), make_reading(13, "D")]
    for future_rows in ([], [make_reading(50, "A")]):
        estimates_df = estimate_remaining_life(make_df(spark, rows + future_rows))
        assert collect_sorted_rows(estimates_df, "serial_number", "is_active") == [
            ("A", True),
            ("B", True),
            ("C", True),
            ("D", False),
        ]


def test_model_weight_increases_with_failures_and_disk_days(spark):
    rows = [
        row
        for size in (1, 9, 10)
        for n in range(size)
        for row in make_lifetime_readings(f"M{size}", f"{size}-{n}", 1, 90 + n, True)
    ]
    rows += [make_reading(3, f"SOUND{size}", model=f"M{size}") for size in (1, 9, 10)]
    estimates_df = estimate_remaining_life(make_df(spark, rows), prior_failures=5)
    assert collect_sorted_rows(estimates_df, "model_weight") == [
        (1 / 6,),
        (9 / 14,),
        (10 / 15,),
    ]
    scores_df = anomalies.score_anomalies(make_df(spark, rows), prior_days=10)
    assert collect_sorted_rows(scores_df.select("model_weight").distinct()) == [
        (3 / 13,),
        (19 / 29,),
        (21 / 31,),
    ]


@pytest.mark.parametrize("service_level", [0.8, 0.95])
def test_spares_meet_service_level(spark, service_level):
    estimates_df = spark.range(600).selectExpr(
        "'M' AS model", "id < 500 AS is_active", "0.1D AS failure_chance"
    )
    ((_, num_active, num_inactive, _, spares),) = collect_sorted_rows(
        estimate_spares(estimates_df, service_level)
    )
    binomial_cdf = np.cumsum(
        [
            math.comb(500, failures) * 0.1**failures * 0.9 ** (500 - failures)
            for failures in range(100)
        ]
    )
    assert (num_active, num_inactive) == (500, 100)
    assert binomial_cdf[spares - 2] < service_level <= binomial_cdf[spares]


def test_failure_odds_match_row_level_logistic_regression(small_archive):
    required_cols = ["failure", TEMPERATURE, HOURS, REALLOCATED, PENDING]
    train = (
        to_pandas(small_archive)
        .drop_duplicates("reading_id")
        .dropna(subset=required_cols)
    )
    terms = [
        np.ones(len(train)),
        (train[TEMPERATURE] - 30) / 10,
        train[HOURS] / 1e4,
        train[REALLOCATED] > 0,
        train[PENDING] > 0,
    ]
    x = np.column_stack(terms).astype(float)
    y = train.failure.to_numpy(float)
    coefficients = np.zeros(5)
    for _ in range(25):
        probability = 1 / (1 + np.exp(-x @ coefficients))
        coefficients += np.linalg.solve(
            (x.T * probability * (1 - probability)) @ x, x.T @ (y - probability)
        )

    fit = to_pandas(failure_odds.fit_failure_odds(small_archive))
    assert fit.term.tolist() == [
        "intercept",
        "temperature",
        "age",
        "reallocated",
        "pending",
    ]
    assert fit.coefficient.tolist() == pytest.approx(coefficients, abs=1e-7)
    assert set(fit.readings) == {len(train)}


def test_failure_risk_identifies_disks_failing_in_holdout_week(archive, tmp_path):
    scored = to_pandas(
        failure_risk.backtest(archive, str(tmp_path / "model")), "serial_number"
    )

    rows = to_pandas(archive).dropna(subset=["serial_number", "event_time"])
    first_failure = (
        rows[rows.failure.eq(True)].groupby("serial_number").event_time.min()
    )
    active_serials = set(
        rows[
            rows.event_time.between(
                day_timestamp(33), LAST_WEEK_START, inclusive="left"
            )
        ].serial_number
    )
    assert set(scored.index) == active_serials - set(
        first_failure[first_failure < LAST_WEEK_START].index
    )
    assert (scored.failed == scored.index.isin(first_failure.index)).all()
    assert area_under_roc(scored.risk, scored.failed) > 0.78
    # Incidents on healthy disks make the overall failure rate vary weekly, but the rate for flagged disks is stable.
    flagged = scored[scored.risk > 0.2]
    assert len(flagged) > 100 and flagged.risk.mean() == pytest.approx(
        flagged.failed.mean(), rel=0.2
    )
    assert Path(tmp_path, "model", "stages").is_dir()


def test_failure_risk_has_no_leakage_from_holdout_week(small_archive, tmp_path):
    is_before_cutoff = col("event_time") < lit(LAST_WEEK_START)
    perturbed_df = small_archive.withColumns(
        {
            name: when(is_before_cutoff, col(name)).otherwise(value)
            for name, value in {"failure": True, PENDING: 900}.items()
        }
    )
    risks = [
        to_pandas(
            failure_risk.backtest(readings_df, str(tmp_path / name)), "serial_number"
        ).risk
        for name, readings_df in (("real", small_archive), ("other", perturbed_df))
    ]
    pd.testing.assert_series_equal(*risks, rtol=1e-6)


def test_forecast_outperforms_naive_baseline(archive):
    forecasts = to_pandas(forecast.backtest(archive), "vault_id", "event_date")
    model_rmse, baseline_rmse = (
        ((forecasts[name] - forecasts.actual_s194) ** 2).mean() ** 0.5
        for name in ("forecast_s194", "previous_s194")
    )
    assert len(forecasts) > 500
    assert sorted(forecasts.index.unique("event_date")) == [
        day_timestamp(day).date() for day in range(40, 47)
    ]
    assert model_rmse < 0.9 * baseline_rmse


def test_forecast_has_no_lookahead_bias(small_archive):
    temperature_offset = when(
        col("event_time") >= lit(day_timestamp(42)), 25
    ).otherwise(0)
    original, perturbed = (
        to_pandas(
            forecast.backtest(readings_df).where(
                col("event_date") <= day_timestamp(42).date()
            ),
            "vault_id",
            "event_date",
        )
        for readings_df in (
            small_archive,
            small_archive.withColumn(
                TEMPERATURE, col(TEMPERATURE) + temperature_offset
            ),
        )
    )
    pd.testing.assert_series_equal(
        original.forecast_s194, perturbed.forecast_s194, rtol=1e-9
    )


def test_forecast_falls_back_to_last_observation_without_history(spark):
    rows = [
        make_reading(1, degrees=20),
        make_reading(4, degrees=26),
        make_reading(4, vault=7),
        make_reading(30, degrees=None),
    ]
    assert collect_sorted_rows(forecast.backtest(make_df(spark, rows))) == [
        (1000, day_timestamp(4).date(), 26.0, 20.0, 20.0)
    ]


def test_imputation_outperforms_mean_baseline_without_holdout_leakage(small_archive):
    estimates = to_pandas(imputation.impute_and_evaluate(small_archive), "reading_id")
    holdout = estimates.dropna()
    assert len(holdout) > 1000 and len(estimates) > len(holdout)
    baseline_mae = (holdout.actual_s194 - holdout.actual_s194.mean()).abs().mean()
    assert (
        holdout.estimate_s194 - holdout.actual_s194
    ).abs().mean() < 0.25 * baseline_mae

    perturbed_df = small_archive.withColumn(
        TEMPERATURE,
        col(TEMPERATURE) + when(col("reading_id") % 10 == 0, 20).otherwise(0),
    )
    perturbed_estimates = to_pandas(
        imputation.impute_and_evaluate(perturbed_df), "reading_id"
    )
    pd.testing.assert_series_equal(
        estimates.estimate_s194, perturbed_estimates.estimate_s194, rtol=1e-9
    )


def test_imputation_falls_back_for_unseen_days_disks_and_vaults(spark):
    train_rows = [
        make_reading(1, "A", 1, 20, reading_id=1),
        make_reading(1, "B", 2, 40, reading_id=2),
    ]
    rows_to_impute = [
        make_reading(9, "A", 1, None, reading_id=3),
        make_reading(1, "C", 2, None, reading_id=4),
        make_reading(1, "D", 3, 9, reading_id=10),
    ]
    estimates_df = imputation.impute_and_evaluate(
        make_df(spark, train_rows + rows_to_impute * 2)
    )
    assert collect_sorted_rows(estimates_df) == [
        (3, None, 20),
        (4, None, 40),
        (10, 9, 30),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_converge_with_low_inertia(spark, data_root, scale):
    disks = to_pandas(
        clusters.cluster_disks(Tables(spark, f"{data_root}/{scale}").archive()),
        "serial_number",
    )
    features = disks.drop(columns="cluster_id")
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(disks.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == list(range(6))
    assert (squared_distances.argmin(axis=1) == disks.cluster_id).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(disks)), disks.cluster_id].sum()
        <= 0.4 * (points**2).sum().sum()
    )


def test_anomaly_scores_identify_failure_days(archive):
    failure_days_df = archive.where("failure").selectExpr(
        "serial_number",
        "date_from_unix_date(int(unix_seconds(event_time) div 86400)) event_date",
        "failure",
    )
    scores_df = anomalies.score_anomalies(archive.drop("failure"))
    labelled_df = scores_df.join(
        failure_days_df.distinct(), ["serial_number", "event_date"], "left"
    )
    disk_days = to_pandas(labelled_df, "serial_number", "event_date")
    assert area_under_roc(disk_days.score, disk_days.failure.notna()) > 0.75


def test_anomaly_scores_use_per_model_baseline(spark):
    temps_by_model = {"COOL": 25, "WARM": 45}
    normal_rows = [
        make_reading(day, name, model=name, degrees=degrees)
        for day in range(200)
        for name, degrees in temps_by_model.items()
    ]
    anomalous_rows = [
        make_reading(1, "HOT", model="COOL", degrees=45),
        make_reading(1, "WORN", model=None, degrees=25, s5=80),
    ]
    scores = to_pandas(
        anomalies.score_anomalies(make_df(spark, normal_rows + anomalous_rows)).where(
            "score > 1"
        ),
        "serial_number",
    )
    assert scores.top_attribute.to_dict() == {"HOT": "temperature", "WORN": "s5"}


@pytest.mark.parametrize("size", ["awkward", "tiny"])
def test_models_return_finite_values_on_edge_case_input(
    spark, awkward_archive, tmp_path, size
):
    tiny_rows = [make_reading(1), make_reading(8), make_reading(8, degrees=None)]
    readings_df = awkward_archive if size == "awkward" else make_df(spark, tiny_rows)
    results_by_column = {
        "risk": failure_risk.backtest(readings_df, str(tmp_path / "model")),
        "forecast_s194": forecast.backtest(readings_df),
        "estimate_s194": imputation.impute_and_evaluate(readings_df),
        "cluster_id": clusters.cluster_disks(readings_df),
        "score": anomalies.score_anomalies(readings_df),
        "readings": failure_odds.fit_failure_odds(readings_df),
    }
    for column, result_df in results_by_column.items():
        values = to_pandas(result_df)[column]
        assert len(values) and np.isfinite(values).all(), column
