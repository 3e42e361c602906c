"""Recursive multi-step forecasting, where each prediction feeds the next hour's features.

Spark builds a timeline per forecast: a week of history plus calendar features for the horizon.
The steps are sequential, so they run within each city's task, vectorized across its forecasts.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.forecasting.features import (
    CALENDAR_FEATURES,
    HISTORY_HOURS,
    LAGS,
    ROLLING_WINDOWS,
    with_calendar_features,
)
from kerbflow.forecasting.models import ensemble_of
from kerbflow.functions.times import add_hours
from kerbflow.schemas import DOUBLE, INT, TEXT, TIMESTAMP_NTZ, record
from kerbflow.support.spread import cogroup_by_keys

FORECAST_SCHEMA = record(
    city=TEXT,
    origin=TIMESTAMP_NTZ,
    step=INT,
    hour_bucket=TIMESTAMP_NTZ,
    prediction=DOUBLE,
)


def compute_history_features(history: np.ndarray) -> np.ndarray:
    """Compute next-hour lag and rolling features for each row of past demand (oldest first)."""
    lags = [history[:, -hours] for hours in LAGS]
    windows = [history[:, -hours:] for hours in ROLLING_WINDOWS]
    rolling = [
        stat
        for window in windows
        for stat in (window.mean(axis=1), window.std(axis=1, ddof=1))
    ]
    return np.column_stack(lags + rolling)


def _predict_recursively(timeline: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    if timeline.empty or model.empty:
        return pd.DataFrame()
    ensemble = ensemble_of(model)
    timeline = timeline.sort_values(["origin", "step"])
    shape = (timeline["origin"].nunique(), timeline["step"].nunique())
    demand = timeline["y"].to_numpy(copy=True).reshape(shape)
    calendar = timeline[list(CALENDAR_FEATURES)].to_numpy().reshape(*shape, -1)
    for hour in range(HISTORY_HOURS, shape[1]):
        features = np.hstack(
            [calendar[:, hour], compute_history_features(demand[:, :hour])]
        )
        demand[:, hour] = np.maximum(ensemble.predict(features), 0)
    timeline = timeline.assign(prediction=demand.ravel())
    return timeline.loc[timeline["step"] > 0, FORECAST_SCHEMA.names]


def forecast_from_origins(
    origins: DataFrame, series: DataFrame, models: DataFrame, hours_ahead: int
) -> DataFrame:
    """Forecast ``hours_ahead`` steps for each ``city`` and ``origin``; the origin is step 1.

    Only demand ``y`` from before the origin is read from ``series``; missing hours count as 0.
    """
    steps = F.explode(F.sequence(F.lit(1 - HISTORY_HOURS), F.lit(hours_ahead)))
    timelines = (
        origins.select("city", "origin", steps.alias("step"))
        .withColumn("hour_bucket", add_hours("origin", F.col("step") - 1))
        .join(
            series.select("city", "hour_bucket", "y"), ["city", "hour_bucket"], "left"
        )
        .withColumn("y", F.expr("if(step < 1, zeroifnull(y), NULL)"))
    )
    cogrouped = cogroup_by_keys(with_calendar_features(timelines), models, "city")
    return cogrouped.applyInPandas(_predict_recursively, FORECAST_SCHEMA)


def forecast_next_hours(
    series: DataFrame, models: DataFrame, hours_ahead: int = 24
) -> DataFrame:
    """Forecast the hours after the last observed one, for every city that has a model."""
    origins = series.groupBy("city").agg(
        add_hours(F.max("hour_bucket"), 1).alias("origin")
    )
    return forecast_from_origins(origins, series, models, hours_ahead).selectExpr(
        "city", "step", "hour_bucket AS timestamp", "prediction AS predicted_demand"
    )


def backtest(
    series: DataFrame, features_df: DataFrame, models: DataFrame, hours_ahead: int = 24
) -> DataFrame:
    """Run a rolling-origin backtest from each midnight whose full horizon is in the holdout set.

    ``features_df`` holds time-based feature rows with a ``held_out`` flag. Returns the MAE per
    city and step, alongside that of a weekly seasonal naive baseline.
    """
    holdout_df = features_df.where("held_out")
    origins = (
        holdout_df.withColumn(
            "hours_left",
            F.expr("count(y) OVER (PARTITION BY city ORDER BY hour_bucket DESC)"),
        )
        .where((F.hour("hour_bucket") == 0) & (F.col("hours_left") >= hours_ahead))
        .selectExpr("city", "hour_bucket AS origin")
    )
    return (
        forecast_from_origins(origins, series, models, hours_ahead)
        .join(holdout_df, ["city", "hour_bucket"])
        .groupBy("city", "step")
        .agg(
            F.count("origin").alias("origins"),
            F.expr("avg(abs(y - prediction)) AS mae"),
            F.expr("avg(abs(y - lag_168h)) AS naive_mae"),
        )
    )
