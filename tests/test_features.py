"""Tests for forecasting features, the holdout split and simple baselines."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from kerbflow.forecasting import baselines, features
from kerbflow.forecasting.features import FEATURES, HISTORY_FEATURES
from kerbflow.forecasting.recursive import compute_history_features
from kerbflow.operators.demand import fill_gaps
from kerbflow.schemas import HOURLY_DEMAND
from kerbflow.sources.dataset import read_table
from tests.builders import START, make_df, make_hourly_series, to_tuples


def feature_rows(
    spark, hourly_rows: list[dict], build_features=features.feature_frame
) -> list:
    return (
        build_features(make_df(spark, hourly_rows, HOURLY_DEMAND))
        .orderBy("hour_bucket")
        .collect()
    )


def test_feature_values_for_linear_series(spark):
    rows = feature_rows(spark, make_hourly_series("Avon", range(200)))
    assert (len(rows), len(rows[0]), len(FEATURES)) == (32, 26, 19)
    assert (rows[0].hour_bucket, rows[0].y) == (START + timedelta(days=7), 168)
    calendar = [0, 3, 0, 0, 1, 0.433884, -0.900969]
    history = [167, 166, 165, 144, 120, 0, 166, 1, 155.5, 7.071068, 83.5, 48.641546]
    assert [rows[0][name] for name in FEATURES] == pytest.approx(
        calendar + history, abs=1e-6
    )


def test_lags_include_dropped_rows_but_not_missing_hours(spark):
    hourly_rows = make_hourly_series("Avon", range(200))
    hourly_rows[180]["revenue"] = None
    del hourly_rows[190]
    row_based_lags = {row.y: row.lag_1h for row in feature_rows(spark, hourly_rows)}
    assert (len(row_based_lags), row_based_lags[181], row_based_lags[191]) == (
        30,
        180,
        189,
    )
    time_based_rows = feature_rows(spark, hourly_rows, features.clock_feature_frame)
    time_based_lags = {row.y: row.lag_1h for row in time_based_rows}
    assert (len(time_based_lags), time_based_lags[181], time_based_lags[191]) == (
        32,
        180,
        0,
    )


def test_gap_after_outlier_timestamp_is_filled_exactly_across_partitions(spark):
    hourly_rows = make_hourly_series("Avon", [9, 1, 2])
    hourly_rows[0]["hour_bucket"] = outlier_ts = datetime(1969, 12, 31, 20)
    hourly_df = make_df(spark, hourly_rows, HOURLY_DEMAND)
    partition_id_expr = "spark_partition_id() AS task"
    all_hours = pd.date_range(outlier_ts, hourly_rows[-1]["hour_bucket"], freq="h")
    demand = pd.Series([9] + [0] * (len(all_hours) - 3) + [1, 2])

    filled_df = fill_gaps(hourly_df).selectExpr(
        "hour_bucket", "ride_requests", "is_gap", partition_id_expr
    )
    filled_df = filled_df.toArrow().sort_by("hour_bucket").to_pandas()
    assert (filled_df["hour_bucket"] == all_hours).all() and (
        filled_df["ride_requests"] == demand
    ).all()
    assert (filled_df["is_gap"] == (demand == 0)).all()

    columns = "hour_bucket", "y", "lag_1h", "lag_168h", "rolling_mean_168h"
    features_df = features.clock_feature_frame(hourly_df).selectExpr(
        *columns, partition_id_expr
    )
    features_df = features_df.toArrow().sort_by("hour_bucket").to_pandas()
    expected = [
        demand,
        demand.shift(1),
        demand.shift(168),
        demand.shift(1).rolling(168).mean(),
    ]
    assert (features_df["hour_bucket"] == all_hours[168:]).all()
    np.testing.assert_allclose(
        features_df[list(columns[1:])], np.transpose(expected)[168:], atol=1e-12
    )
    for result_df in (filled_df, features_df):
        assert result_df["task"].nunique() >= min(
            spark.sparkContext.defaultParallelism, 4
        )


def test_features_do_not_leak_current_or_future_demand(spark):
    flat, spiked = (
        [
            [row[name] for name in FEATURES]
            for row in feature_rows(spark, make_hourly_series("Avon", demand))
        ]
        for demand in ([5] * 180, [5] * 175 + [900] * 5)
    )
    first_spike = 175 - 168
    assert flat[: first_spike + 1] == spiked[: first_spike + 1]
    assert flat[first_spike + 1] != spiked[first_spike + 1]


def test_rolling_stats_are_numerically_stable_with_outlier_and_large_mean(spark):
    demand = 10**7 + np.random.default_rng(1).integers(0, 3, 400)
    demand[5] = 10**15
    rows = feature_rows(spark, make_hourly_series("Avon", demand.tolist()))
    history_windows = np.lib.stride_tricks.sliding_window_view(
        demand[:-1].astype(float), 168
    )
    actual = [[row[name] for name in HISTORY_FEATURES] for row in rows]
    np.testing.assert_allclose(
        actual, compute_history_features(history_windows), rtol=1e-8
    )


def test_next_hour_features_match_training_features(spark):
    hourly_rows = make_hourly_series(
        "Avon", np.random.default_rng(2).integers(0, 90, 180).tolist()
    )
    (next_hour_row,) = feature_rows(
        spark, hourly_rows[:-1], features.next_hour_features
    )
    last_row = feature_rows(spark, hourly_rows)[-1]
    assert next_hour_row.hour_bucket == last_row.hour_bucket
    assert [next_hour_row[name] for name in FEATURES] == pytest.approx(
        [last_row[name] for name in FEATURES]
    )
