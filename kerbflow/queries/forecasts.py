"""Forecast features, baselines and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.forecasting import baselines, features, models
from kerbflow.forecasting.holdout import error_summary, with_holdout
from kerbflow.forecasting.registry import ModelRegistry
from kerbflow.operators.demand import hourly_demand
from kerbflow.operators.filters import filter_by_city
from kerbflow.plans import training
from kerbflow.plans.daily import load_and_retrain
from kerbflow.plans.rollup import refresh_hourly_demand
from kerbflow.queries import fragments as sql
from kerbflow.queries.demand import HOURLY_DEMAND_FILLED_SQL
from kerbflow.queries.workspace import create_temp_store
from kerbflow.sources.dataset import read_table, read_tables, get_table_path
from kerbflow.support.joins import get_new_records
from kerbflow.support.scratch import checkpoint_df, create_scratch_folder

RUN_COLUMNS = (
    "city",
    "run_name",
    "n_features",
    "train_hours",
    "test_hours",
    "mae",
    "mape",
)

TOWN_SERIES_SQL = r"""
SELECT *, CASE
    WHEN regexp_full_match(ride_requests, ' *[+-]?\d+(\.\d+)? *') THEN trim(ride_requests)::DOUBLE
    ELSE 0
END AS y
FROM town_demand
"""


def _read_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand(read_table(spark, data_dir, "rides"))


def _create_temp_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, create_scratch_folder(spark, "models"))


def feature_frame(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Build the training features for each town.

    Row counts per town, before and after dropping incomplete rows, are logged and written to a
    table at ``report_path``.
    """
    town_demand = read_table(spark, data_dir, "town_demand")
    return training.build_feature_frame(
        town_demand, report_path or create_scratch_folder(spark, "feature-rows")
    )


FEATURE_FRAME_SQL = sql.feature_frame(TOWN_SERIES_SQL)


def clock_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each city's training features on a gap-filled series, so lags are in clock hours."""
    return features.clock_feature_frame(_read_hourly_demand(spark, data_dir))


CLOCK_FEATURE_FRAME_SQL = f"""
SELECT city, hour_bucket, {sql.FEATURE_COLUMNS}, y
FROM ({sql.with_features(sql.demand_series(HOURLY_DEMAND_FILLED_SQL))})
WHERE lag_168h IS NOT NULL
"""


def next_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features for scoring each town's next hour."""
    return features.next_hour_features(read_table(spark, data_dir, "town_demand"))


EXTENDED_TOWN_SERIES_SQL = f"""
SELECT city, hour_bucket, y FROM ({TOWN_SERIES_SQL})
UNION ALL SELECT city, max(hour_bucket) + INTERVAL 1 HOUR, NULL FROM town_demand GROUP BY city
"""

NEXT_HOUR_FEATURES_SQL = f"""
SELECT city, hour_bucket, {sql.FEATURE_COLUMNS} FROM ({sql.with_features(EXTENDED_TOWN_SERIES_SQL)})
WHERE y IS NULL AND lag_168h IS NOT NULL
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and holdout sets and return a split summary per town."""
    town_demand = read_table(spark, data_dir, "town_demand")
    return training.write_training_sets(
        town_demand, create_scratch_folder(spark, "training-sets")
    )


TRAIN_TEST_SPLIT_SQL = f"""
SELECT city, hourly_rows, count(n) AS feature_rows, count(n) >= 48 AS trainable,
    count(*) FILTER (n >= 48 AND NOT held_out) AS train_rows,
    count(*) FILTER (n >= 48 AND held_out) AS test_rows,
    max(hour_bucket) FILTER (n >= 48 AND NOT held_out) AS last_train_hour,
    min(hour_bucket) FILTER (n >= 48 AND held_out) AS first_test_hour
FROM (SELECT city, count(*) AS hourly_rows FROM town_demand GROUP BY city)
LEFT JOIN ({sql.with_holdout_flag(FEATURE_FRAME_SQL)}) USING (city)
GROUP BY city, hourly_rows
"""


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's holdout errors for four naive baselines, to benchmark the models."""
    feature_rows = with_holdout(
        features.feature_frame(_read_hourly_demand(spark, data_dir))
    )
    return baselines.evaluate_naive_baselines(feature_rows)


CITY_FEATURE_FRAME_SQL = sql.feature_frame(
    sql.demand_series(sql.hourly_rollup("rides"))
)

NAIVE_FORECAST_ERRORS_SQL = f"""
SELECT city, baseline, count(*) AS test_hours, avg(abs(y - prediction)) AS mae,
    avg(abs(greatest(y, 1) - greatest(prediction, 1)) / greatest(y, 1)) AS mape,
    printf('%.1f%%', 100 * mape) AS mape_text
FROM (
    SELECT city, y, held_out, lag_1h, lag_24h, lag_168h,
        avg(y) FILTER (NOT held_out) OVER (PARTITION BY city) AS train_mean
    FROM ({sql.with_holdout_flag(CITY_FEATURE_FRAME_SQL)}) WHERE n >= 48
) UNPIVOT (prediction FOR baseline IN (lag_1h, lag_24h, lag_168h, train_mean))
WHERE held_out GROUP BY city, baseline
"""


def autoregressive_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge regression on lag features per town, and return its holdout errors."""
    town_demand = read_table(spark, data_dir, "town_demand")
    return training.benchmark_autoregression(
        town_demand, create_scratch_folder(spark, "autoregression")
    )


def train_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, save and log one forecaster per city from the stored hourly rollup."""
    store = create_temp_store(spark, data_dir)
    store.hourly_demand.replace(_read_hourly_demand(spark, data_dir))
    runs = training.train_from_store(
        spark, store.path, create_scratch_folder(spark, "models")
    )
    return runs.select(*RUN_COLUMNS)


def train_town_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate, save and log one forecaster per town from its hourly demand."""
    town_demand = read_table(spark, data_dir, "town_demand")
    return training.train_models(town_demand, _create_temp_registry(spark)).select(
        *RUN_COLUMNS
    )


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model per city and return the end-of-run summary of holdout errors."""
    hourly = checkpoint_df(_read_hourly_demand(spark, data_dir))
    return error_summary(training.train_models(hourly, _create_temp_registry(spark)))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-step-ahead prediction and actual demand for each holdout hour."""
    feature_rows = training.split_rows(_read_hourly_demand(spark, data_dir))
    predictions = models.score(
        feature_rows.filter("held_out"), training.fit_before_holdout(feature_rows)
    )
    return predictions.withColumn("abs_error", F.abs(F.col("y") - F.col("prediction")))


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of each city's forecaster."""
    feature_rows = training.split_rows(_read_hourly_demand(spark, data_dir))
    return models.feature_importances(training.fit_before_holdout(feature_rows))


def demand_forecast(
    spark: SparkSession, data_dir: str, city: str | None = None, hours_ahead: int = 24
) -> DataFrame:
    """Train and save models with clock-hour lags, then publish each city's forecast as JSON."""
    hourly = checkpoint_df(filter_by_city(_read_hourly_demand(spark, data_dir), city))
    registry = _create_temp_registry(spark)
    training.train_models(hourly, registry, lags="clock")
    output_dir = create_scratch_folder(spark, "dashboard")
    return training.publish_forecast(hourly, registry, output_dir, city, hours_ahead)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 24-hour forecast from each holdout midnight and return errors by horizon."""
    return training.backtest_forecast(
        checkpoint_df(_read_hourly_demand(spark, data_dir))
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models on the stored rides, then score the new hours from the live feed."""
    rides, feed = read_tables(spark, data_dir, "rides", "ride_feed")
    stored_hourly = checkpoint_df(hourly_demand(rides))
    models_path = create_scratch_folder(spark, "models")
    training.train_models(stored_hourly, ModelRegistry(spark, models_path))

    required_columns = [
        "ride_id",
        "city",
        "request_ts",
        "surge_multiplier",
        "final_fare",
        "ride_status",
    ]
    live_rides = feed.dropna(subset=["city", "request_ts"]).select(*required_columns)
    all_rides = rides.select(*required_columns).union(
        get_new_records(live_rides, rides, "ride_id")
    )
    last_hours = stored_hourly.groupBy("city").agg(
        F.max("hour_bucket").alias("last_hour")
    )
    registry = ModelRegistry(spark, models_path)
    return training.score_new_hours(hourly_demand(all_rides), last_hours, registry)


def forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune hyperparameters with time-series cross-validation and save each city's best model."""
    hourly = checkpoint_df(_read_hourly_demand(spark, data_dir))
    return training.tune_models(hourly, _create_temp_registry(spark))


def daily_load_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ride files into a store seeded with historical data, then retrain all city models."""
    store = create_temp_store(spark, data_dir, "rides", "drivers", "riders")
    input_path = get_table_path(data_dir, "ride_csv_lines")
    return load_and_retrain(
        spark, input_path, store.path, create_scratch_folder(spark, "models")
    )


def training_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, load the ride files and retrain, then compare both runs using only the run log."""
    store = create_temp_store(spark, data_dir, "rides", "drivers", "riders")
    models_path = create_scratch_folder(spark, "models")
    refresh_hourly_demand(store)
    training.train_from_store(spark, store.path, models_path)
    load_and_retrain(
        spark, get_table_path(data_dir, "ride_csv_lines"), store.path, models_path
    )
    return ModelRegistry(spark, models_path).history("rows")
