"""Naive and autoregressive baselines for the boosted trees. Both need a ``held_out`` column."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kerbflow.forecasting.features import LAGS
from kerbflow.forecasting.holdout import error_measures, percent_text
from kerbflow.functions.measures import snap_to_zero
from kerbflow.schemas import DOUBLE

NAIVE_BASELINES = ("lag_1h", "lag_24h", "lag_168h", "train_mean")
LAG_FEATURES = tuple(f"lag_{hours}h" for hours in LAGS)


def evaluate_naive_baselines(features_df: DataFrame) -> DataFrame:
    """Compute per-city holdout errors for the 1h, 24h and 168h lag and training-mean baselines."""
    train_mean = F.avg(F.when(~F.col("held_out"), F.col("y"))).over(
        Window.partitionBy("city")
    )
    map_entries = ", ".join(f"'{name}', {name}" for name in NAIVE_BASELINES)
    return (
        features_df.withColumn("train_mean", train_mean)
        .where("held_out")
        .selectExpr(
            "city", "y", f"explode(map({map_entries})) AS (baseline, prediction)"
        )
        .groupBy("city", "baseline")
        .agg(F.count("y").alias("test_hours"), *error_measures())
        .withColumn("mape_text", percent_text(F.col("mape")))
    )


def _solve_linear_systems(matrices: pd.Series, vectors: pd.Series) -> pd.Series:
    """Solve a batch of small linear systems whose matrices are flattened in row-major order."""
    rhs = np.stack(vectors)
    n_systems, size = rhs.shape
    solutions = np.linalg.solve(
        np.stack(matrices).reshape(n_systems, size, size), rhs[..., None]
    )
    return pd.Series(list(solutions[..., 0]))


def _weighted_sum_sql(terms: list[str]) -> str:
    return " + ".join(f"weights[{index}] * {term}" for index, term in enumerate(terms))


def fit_autoregression(features_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit a per-city ridge regression of ``y`` on its lags; the intercept is not penalised.

    Spark computes the normal equations for all cities in one aggregation. NumPy only solves the
    resulting 6x6 systems, one batch of cities at a time.
    """

    def scatter_entry_sql(left: str, right: str) -> str:
        ridge_term = f" + {penalty}D" if left == right else ""
        return (
            f"covar_pop({min(left, right)}, {max(left, right)}) * count(y){ridge_term}"
        )

    matrix_sql = ", ".join(
        scatter_entry_sql(left, right)
        for left in LAG_FEATURES
        for right in LAG_FEATURES
    )
    normal_equations = (
        features_df.where("NOT held_out")
        .groupBy("city")
        .agg(
            F.count("y").alias("train_hours"),
            F.expr(f"array({matrix_sql}) AS matrix"),
            F.expr(
                f"array({', '.join(scatter_entry_sql(lag, 'y') for lag in LAG_FEATURES)}) AS vector"
            ),
            *[F.avg(name).alias(f"mean_{name}") for name in (*LAG_FEATURES, "y")],
        )
    )
    weights = F.pandas_udf(_solve_linear_systems, ArrayType(DOUBLE))("matrix", "vector")
    intercept_sql = (
        f"mean_y - ({_weighted_sum_sql([f'mean_{lag}' for lag in LAG_FEATURES])})"
    )
    return normal_equations.withColumn("weights", weights).select(
        "city",
        "train_hours",
        F.lit(list(LAG_FEATURES)).alias("feature_names"),
        F.expr(intercept_sql).alias("intercept"),
        "weights",
    )


def evaluate_autoregression(features_df: DataFrame, models: DataFrame) -> DataFrame:
    """Compute holdout errors for each city with a fitted model, flooring predictions at 0."""
    prediction = F.expr(
        f"greatest(intercept + {_weighted_sum_sql(list(LAG_FEATURES))}, 0D)"
    )
    return (
        features_df.where("held_out")
        .join(models, "city")
        .withColumn("prediction", prediction)
        .groupBy("city", "train_hours")
        .agg(F.count("y").alias("test_hours"), *error_measures())
        .withColumns({name: snap_to_zero(F.col(name)) for name in ("mae", "mape")})
    )
