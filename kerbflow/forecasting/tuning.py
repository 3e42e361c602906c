"""Per-city hyperparameter tuning with time series cross-validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.forecasting.boosting import BoostingSettings
from kerbflow.forecasting.holdout import error_measures
from kerbflow.forecasting.models import fit_models, score, settings_column

# The default is listed first so that it wins ties. The others trade capacity for lower variance.
PARAM_GRID = (
    BoostingSettings(),
    BoostingSettings(trees=200, leaves=15),
    BoostingSettings(trees=150, learning_rate=0.05, leaves=7),
    BoostingSettings(trees=300, learning_rate=0.05, leaves=4),
)


def cross_validate(
    train_df: DataFrame,
    candidates: Sequence[BoostingSettings] = PARAM_GRID,
    folds: int = 3,
) -> DataFrame:
    """Compute validation errors per city, candidate and fold, fitting all models in one stage.

    The second half of each city's rows is split into ``folds`` blocks. Fold k trains on all rows
    before block k and validates on that block, which prevents leakage of future data.
    """
    trial_keys = ["city", "candidate", "fold"]
    block = (
        F.ntile(2 * folds).over(Window.partitionBy("city").orderBy("hour_bucket"))
        - folds
    )
    candidate_settings = F.array(*map(settings_column, candidates))
    trials = (
        train_df.withColumn("block", block)
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
        .withColumn(
            "candidate", F.explode(F.sequence(F.lit(1), F.lit(len(candidates))))
        )
        .withColumn("settings", F.element_at(candidate_settings, F.col("candidate")))
    )
    models = fit_models(trials.filter("block < fold"), trial_keys)
    train_sizes = trials.groupBy(*trial_keys, "settings").agg(
        F.expr("count_if(block < fold) AS train_hours")
    )
    return (
        score(trials.filter("block = fold"), models, trial_keys)
        .groupBy(*trial_keys)
        .agg(F.count("y").alias("test_hours"), *error_measures())
        .join(train_sizes, trial_keys)
    )


def rank_candidates(cv_results: DataFrame) -> DataFrame:
    """Average candidate errors across folds and flag each city's lowest MAE with ``is_best``."""
    rank = F.row_number().over(
        Window.partitionBy("city").orderBy("cv_mae", "candidate")
    )
    return (
        cv_results.groupBy("city", "candidate", "settings")
        .agg(F.avg("mae").alias("cv_mae"), F.avg("mape").alias("cv_mape"))
        .withColumn("is_best", rank == 1)
    )
