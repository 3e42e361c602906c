"""Tests for the output shape and holdout accuracy of forecasting queries on the largest sample."""

from functools import partial

import numpy as np
import pytest

from kerbflow.queries import forecasts
from kerbflow.queries import fragments as sql
from kerbflow.queries.live import FEED_RIDES_WITH_CITY_AND_TIME_SQL
from kerbflow.queries.loads import DAILY_LOAD_ROLLUP_SQL
from kerbflow.support.session import run_concurrently
from tests.compare import assert_same_rows, connect_duckdb

QUERIES = (
    forecasts.train_city_models,
    forecasts.training_summary,
    forecasts.holdout_predictions,
    forecasts.forecast_feature_importance,
    forecasts.demand_forecast,
    forecasts.forecast_backtest,
    forecasts.saved_model_scoring,
    forecasts.forecast_tuning,
    forecasts.daily_load_and_retrain,
    forecasts.training_run_history,
)


@pytest.fixture(scope="module")
def results(spark, data_root):
    def run_query(query):
        return (
            query(spark, f"{data_root}/sf0.1").toPandas().set_index("city").sort_index()
        )

    result_dfs = run_concurrently(
        spark, *(partial(run_query, query) for query in QUERIES)
    )
    return dict(zip(QUERIES, result_dfs))


@pytest.fixture(scope="module")
def by_city(data_root):
    connection = connect_duckdb(f"{data_root}/sf0.1")
    return (
        lambda statement: connection.execute(statement)
        .df()
        .set_index("city")
        .sort_index()
    )


@pytest.fixture(scope="module")
def mean_forecast(by_city):
    """Return the holdout size and training-mean baseline error for each trainable city."""
    return by_city(
        f"FROM ({forecasts.NAIVE_FORECAST_ERRORS_SQL}) WHERE baseline = 'train_mean'"
    )


def test_city_models_outperform_mean_baseline(results, mean_forecast):
    runs = results[forecasts.train_city_models]
    assert (runs["test_hours"] == mean_forecast["test_hours"]).all()
    assert (runs["mae"] < mean_forecast["mae"]).all()


def test_logged_mae_matches_holdout_predictions(results):
    logged_mae = results[forecasts.train_city_models]["mae"]
    holdout_mae = (
        results[forecasts.holdout_predictions]["abs_error"].groupby("city").mean()
    )
    np.testing.assert_allclose(holdout_mae, logged_mae)
    np.testing.assert_allclose(
        results[forecasts.training_summary]["mae"], logged_mae.round(2)
    )


def test_feature_importances_sum_to_one(results, mean_forecast):
    totals = (
        results[forecasts.forecast_feature_importance]["importance"]
        .groupby("city")
        .sum()
    )
    assert totals.to_dict() == pytest.approx(dict.fromkeys(mean_forecast.index, 1))


def test_forecasts_correlate_with_previous_week_demand(results, by_city):
    previous_week = by_city(
        f"SELECT city, hour_bucket + INTERVAL 168 HOUR AS timestamp, y "
        f"FROM ({forecasts.CLOCK_FEATURE_FRAME_SQL})"
    )
    joined = results[forecasts.demand_forecast].merge(
        previous_week, on=["city", "timestamp"]
    )
    assert len(joined) == 7 * 24
    for _, city_df in joined.groupby("city"):
        assert city_df["predicted_demand"].corr(city_df["y"]) > 0.5


def test_backtest_has_fourteen_origins_and_outperforms_mean_baseline(
    results, mean_forecast
):
    full_holdout = mean_forecast[mean_forecast["test_hours"] == 336]
    steps = results[forecasts.forecast_backtest].loc[full_holdout.index]
    assert len(steps) == 24 * len(full_holdout) and (steps["origins"] == 14).all()
    assert (steps["mae"].groupby("city").mean() < full_holdout["mae"]).all()


def test_backtest_evaluates_naive_baseline_on_same_hours(results, by_city):
    expected = by_city(
        f"""SELECT city, hour(hour_bucket) + 1, count(*), avg(abs(y - lag_168h)) FROM (
            FROM ({sql.with_holdout_flag(forecasts.CLOCK_FEATURE_FRAME_SQL)}) WHERE held_out AND n >= 48
            QUALIFY count(*) OVER (PARTITION BY city, hour_bucket::DATE) = 24
        ) GROUP BY 1, 2"""
    )
    actual = results[forecasts.forecast_backtest][["step", "origins", "naive_mae"]]
    assert_same_rows(actual.itertuples(), expected.itertuples())


def test_saved_models_score_all_feature_rows_after_training_period(
    results, by_city, mean_forecast
):
    rides_sql = f"""(FROM rides UNION ALL
        SELECT {sql.RIDE_COLUMNS} FROM ({FEED_RIDES_WITH_CITY_AND_TIME_SQL}) ANTI JOIN rides USING (ride_id))"""
    expected = by_city(
        f"""SELECT city, hour_bucket, y
        FROM ({sql.feature_frame(sql.demand_series(sql.hourly_rollup(rides_sql)))}) hours
        WHERE hour_bucket > (SELECT max(request_ts) FROM rides WHERE city = hours.city)"""
    )
    actual = results[forecasts.saved_model_scoring][["hour_bucket", "y"]]
    assert_same_rows(
        actual.itertuples(), expected.loc[mean_forecast.index].itertuples()
    )


def test_saved_models_outperform_constant_baseline_in_week_after_training(results):
    for _, city_df in results[forecasts.saved_model_scoring].groupby("city"):
        assert str(city_df["hour_bucket"].min()) >= "2026-04-06"
        y = city_df["y"]
        assert (y - city_df["prediction"]).abs().mean() < (y - y.mean()).abs().mean()


def test_tuning_selects_lowest_cv_mae_per_city(results, mean_forecast):
    candidates = results[forecasts.forecast_tuning]
    best = candidates[candidates["is_best"]]
    assert (best["cv_mae"] == candidates["cv_mae"].groupby("city").min()).all()
    assert (best["holdout_mae"] < mean_forecast["mae"]).all()


def test_daily_retrain_uses_existing_and_new_rides(results, by_city):
    runs = results[forecasts.daily_load_and_retrain]
    expected = by_city(
        f"""SELECT city, sum(ride_requests) AS stored_rides, max(hour_bucket) AS last_hour,
            stored_rides - (SELECT count(*) FROM rides WHERE city = hours.city) AS new_rides
        FROM ({DAILY_LOAD_ROLLUP_SQL}) hours GROUP BY city"""
    ).loc[runs.index]
    assert len(runs) >= 7 and (runs[expected.columns] == expected).all(axis=None)
    features_sql = sql.with_holdout_flag(
        sql.feature_frame(sql.demand_series(DAILY_LOAD_ROLLUP_SQL))
    )
    row_counts = by_city(
        f"SELECT city, max(n) FROM ({features_sql}) WHERE n >= 48 GROUP BY city"
    )
    assert_same_rows(
        (runs["train_hours"] + runs["test_hours"]).items(), row_counts.itertuples()
    )


def test_training_history_records_all_cities_for_both_runs(results, by_city):
    history = results[forecasts.training_run_history]
    runs = {
        1: (forecasts.train_city_models, sql.hourly_rollup("rides")),
        2: (forecasts.daily_load_and_retrain, DAILY_LOAD_ROLLUP_SQL),
    }
    for run_number, (query, rollup_sql) in runs.items():
        expected = by_city(
            f"""SELECT city, sum(hours.ride_requests)::BIGINT, count(*), count(y)
            FROM ({rollup_sql}) hours
            LEFT JOIN ({sql.feature_frame(sql.demand_series(rollup_sql))}) USING (city, hour_bucket)
            GROUP BY city"""
        )
        run_df = history[history["run"] == run_number]
        counts = run_df[["stored_rides", "hourly_rows", "feature_rows"]]
        assert_same_rows(counts.itertuples(), expected.itertuples())
        np.testing.assert_allclose(
            run_df.query("outcome == 'trained'")["mae"], results[query]["mae"]
        )


def test_town_models_outperform_linear_benchmark_overall(spark, sample_dir):
    boosted_mae, linear_mae = (
        dict(query(spark, sample_dir).select("city", "mae").collect())
        for query in (forecasts.train_town_models, forecasts.autoregressive_benchmark)
    )
    assert boosted_mae.keys() == linear_mae.keys()
    assert sum(boosted_mae.values()) < sum(linear_mae.values())
