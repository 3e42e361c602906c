"""Per-city logistic regression of cancellation probability on surge.

Surge has under 2,000 possible values, and the ride and cancellation counts at each are sufficient
statistics. A single pass over the rides therefore supports every Newton step for every city.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.measures import (
    CANCELLED,
    ride_count,
    status_count,
    snap_to_zero,
)
from kerbflow.schemas import BIGINT, DOUBLE, TEXT, record

FIT_SCHEMA = record(
    city=TEXT,
    total_rides=BIGINT,
    cancelled_rides=BIGINT,
    intercept=DOUBLE,
    slope=DOUBLE,
)

MAX_NEWTON_STEPS = 200


def _fit_city(levels: pd.DataFrame) -> pd.DataFrame:
    levels = levels.sort_values("surge")
    rides, cancelled = (
        levels[name].to_numpy(float) for name in ("total_rides", "cancelled_rides")
    )
    design = np.column_stack([np.ones(len(levels)), levels["surge"]])

    def log_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return cancelled @ np.logaddexp(0, -logits) + (
            rides - cancelled
        ) @ np.logaddexp(0, logits)

    weights = np.zeros(2)
    for _ in range(MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (rides * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(
            hessian, design.T @ (cancelled - rides * probs), rcond=None
        )[0]
        while log_loss(weights + step) > log_loss(weights) * (1 + 1e-12):
            step /= 2
        weights += step
        if np.abs(step).max() <= 1e-11 * (1 + np.abs(weights).max()):
            break
    totals = levels.groupby("city", as_index=False)[
        ["total_rides", "cancelled_rides"]
    ].sum()
    return totals.assign(intercept=weights[0], slope=weights[1])


def cancellation_probability(surge: Column | float) -> Column:
    """Return the predicted probability at ``surge`` from the ``intercept`` and ``slope`` columns."""
    return 1 / (1 + F.exp(-F.col("intercept") - F.col("slope") * surge))


def cancellation_model(rides: DataFrame) -> DataFrame:
    """Fit each city's maximum-likelihood intercept and slope, and predict at surge 1 and 2.

    A unique fit exists only if the surge ranges of cancelled and non-cancelled rides overlap.
    Cities without that overlap are omitted.
    """
    levels = (
        rides.where("surge_multiplier IS NOT NULL")
        .groupBy("city", "surge_multiplier")
        .agg(ride_count(), status_count(CANCELLED))
        .selectExpr(
            "city",
            "double(surge_multiplier) AS surge",
            "total_rides",
            "cancelled_rides",
        )
    )
    by_city = Window.partitionBy("city")
    cancelled_surge = F.expr("if(cancelled_rides > 0, surge, NULL)")
    other_surge = F.expr("if(cancelled_rides < total_rides, surge, NULL)")
    has_overlap = (
        F.min(cancelled_surge).over(by_city) < F.max(other_surge).over(by_city)
    ) & (F.max(cancelled_surge).over(by_city) > F.min(other_surge).over(by_city))
    training_df = levels.withColumn("overlap", has_overlap).where("overlap")
    fits = training_df.groupBy("city").applyInPandas(_fit_city, FIT_SCHEMA)
    output_cols = {
        "intercept": F.col("intercept"),
        "slope": F.col("slope"),
        "p_at_1": cancellation_probability(1.0),
        "p_at_2": cancellation_probability(2.0),
    }
    return fits.withColumns(
        {name: snap_to_zero(value) for name, value in output_cols.items()}
    )
