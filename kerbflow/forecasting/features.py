"""Calendar, lag and rolling features of hourly demand.

Features are built on hourly series rather than individual rides. A series has at most 8,784 rows
a year regardless of ride volume, so per-city window partitions stay small and run in parallel.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import cos, sin, tau

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.csv_fields import NUMBER_PATTERN
from kerbflow.functions.measures import snap_to_zero
from kerbflow.functions.times import add_hours
from kerbflow.operators.demand import densify_hourly_blocks, fill_gaps
from kerbflow.schemas import TEXT
from kerbflow.support.ranking import top_n_per_group

# Lag offsets and rolling window sizes, in hours. Each window size must be a multiple of the
# previous one.
LAGS = (1, 2, 3, 24, 48, 168)
ROLLING_WINDOWS = (3, 24, 168)
HISTORY_HOURS = max(*LAGS, *ROLLING_WINDOWS)

CALENDAR_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
)
HISTORY_FEATURES = (
    *[f"lag_{hours}h" for hours in LAGS],
    *[
        f"rolling_{stat}_{hours}h"
        for hours in ROLLING_WINDOWS
        for stat in ("mean", "std")
    ],
)
# Input features of every model, in order.
FEATURES = (*CALENDAR_FEATURES, *HISTORY_FEATURES)

MEASURE_COLUMNS = ("completed_rides", "avg_surge", "revenue")


def with_target(hourly: DataFrame) -> DataFrame:
    """Add the target ``y``: the request count as a double, or 0 if missing or unparseable."""
    count = F.col("ride_requests")
    if hourly.schema["ride_requests"].dataType == TEXT:
        count = F.when(count.rlike(NUMBER_PATTERN), count)
    return hourly.withColumn("y", count.cast("double")).fillna(0.0, "y")


def _cyclical_encoding_sql(column: str, period: int) -> list[str]:
    """Build SQL for the sine/cosine encoding of a column using precomputed lookup tables."""
    angles = [tau * step / period for step in range(period)]
    tables = [
        ", ".join(f"{trig_fn(angle):z.15f}D" for angle in angles)
        for trig_fn in (sin, cos)
    ]
    return [f"get(array({table}), {column})" for table in tables]


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the calendar features derived from ``hour_bucket``; Monday is day 0."""
    exprs = ["hour(hour_bucket)", "weekday(hour_bucket)", "int(day_of_week >= 5)"]
    exprs += _cyclical_encoding_sql("hour_of_day", 24) + _cyclical_encoding_sql(
        "day_of_week", 7
    )
    aliased = [
        f"{expr} AS {name}" for name, expr in zip(CALENDAR_FEATURES, exprs, strict=True)
    ]
    return df.selectExpr("*", *aliased)


def _with_rolling_stats(
    series: DataFrame, window_size: int, block_size: int, over_clause: str
) -> DataFrame:
    """Add the mean and standard deviation of the previous ``window_size`` rows.

    Both are null unless the window is full.

    Spark recomputes a sliding frame for every row, which takes 168 steps for a weekly window.
    Instead, the statistics are pooled from the ``mean`` and population ``variance`` of consecutive
    blocks: a week from seven days, a day from eight 3-hour blocks. Unlike running sums of squares,
    this is numerically stable. Both columns are overwritten with this window's values, for use as
    the blocks of the next larger window.
    """
    offsets = range(0, window_size, block_size)
    mean_cols = [f"mean_{offset}" for offset in offsets]
    within_sql = " + ".join(
        f"lag(variance, {offset}) {over_clause}" for offset in offsets
    )
    between_sql = " + ".join(f"pow({mean_col} - mean, 2)" for mean_col in mean_cols)
    blocks = series.selectExpr(
        "* EXCEPT (mean, variance)",
        *[f"lag(mean, {offset}) {over_clause} AS mean_{offset}" for offset in offsets],
        f"{within_sql} AS variance_within",
    )
    pooled = blocks.selectExpr(
        f"* EXCEPT ({', '.join(mean_cols)}, variance_within)",
        f"({' + '.join(mean_cols)}) / {len(mean_cols)} AS mean",
        f"(variance_within + {between_sql}) / {len(mean_cols)} AS variance",
    )
    stats = {
        "mean": F.col("mean"),
        "std": F.expr(f"sqrt(variance * {window_size / (window_size - 1)}D)"),
    }
    return pooled.withColumns(
        {f"rolling_{stat}_{window_size}h": snap_to_zero(stats[stat]) for stat in stats}
    )


def with_features(series: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Add all features to a series of ``hour_bucket`` and ``y``, partitioned by ``keys``.

    Lags and rolling windows are row-based, so they ignore time gaps. They exclude the current row.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY hour_bucket)"
    lags = [f"lag(y, {hours}) {over_clause} AS lag_{hours}h" for hours in LAGS]
    df = series.selectExpr("*", *lags).selectExpr(
        "*", "lag_1h AS mean", "0D AS variance"
    )
    for block_size, window_size in pairwise((1, *ROLLING_WINDOWS)):
        df = _with_rolling_stats(df, window_size, block_size, over_clause)
    return with_calendar_features(df).selectExpr(*series.columns, *FEATURES)


def with_row_based_features(hourly: DataFrame) -> DataFrame:
    """Add row-based features and a ``usable`` flag to every observed hour.

    A row with a null or NaN feature or measure is not usable, but still contributes to the
    features of later rows.
    """
    # A finite weekly mean implies that all features are valid. Checking them all in one predicate
    # would make Spark's constraint inference double its work with each feature.
    conditions = [f"abs(rolling_mean_{HISTORY_HOURS}h) < double('inf')"]
    conditions += [
        f"{name} IS NOT NULL AND NOT isnan({name})" for name in MEASURE_COLUMNS
    ]
    columns = (
        "city",
        "hour_bucket",
        "y AS ride_requests",
        *MEASURE_COLUMNS,
        *FEATURES,
        "y",
    )
    features_df = with_features(with_target(hourly))
    return features_df.selectExpr(*columns, f"{' AND '.join(conditions)} AS usable")


def feature_frame(hourly: DataFrame) -> DataFrame:
    """Return the usable rows of :func:`with_row_based_features` as training data."""
    return with_row_based_features(hourly).filter("usable").drop("usable")


def build_dense_hourly_series(hourly: DataFrame) -> DataFrame:
    """Return each city's gap-filled hourly demand ``y``, from its first to its last hour."""
    return with_target(fill_gaps(hourly)).select("city", "hour_bucket", "y")


def clock_feature_frame(hourly: DataFrame) -> DataFrame:
    """Build training rows with time-based lags for every hour after each city's first week.

    Windows are partitioned by city and time block, and each block includes a one-week lookback.
    """
    blocks = with_target(densify_hourly_blocks(hourly, overlap=HISTORY_HOURS))
    series = blocks.select("city", "block", "borrowed", "hour_bucket", "y")
    features_df = with_features(series, ["city", "block"])
    features_df = features_df.filter(
        f"NOT borrowed AND lag_{HISTORY_HOURS}h IS NOT NULL"
    )
    return features_df.select("city", "hour_bucket", *FEATURES, "y")


def count_feature_rows(hourly: DataFrame) -> DataFrame:
    """Count each city's ``hourly_rows`` and its ``feature_rows`` with full history and measures."""
    row_number = F.row_number().over(Window.partitionBy("city").orderBy("hour_bucket"))
    has_measures = " AND ".join(
        f"NOT isnan({name}) AND {name} IS NOT NULL" for name in MEASURE_COLUMNS
    )
    return (
        hourly.withColumn("usable", (row_number > HISTORY_HOURS) & F.expr(has_measures))
        .groupBy("city")
        .agg(
            F.count("city").alias("hourly_rows"),
            F.count_if("usable").alias("feature_rows"),
        )
    )


def next_hour_features(hourly: DataFrame) -> DataFrame:
    """Build features for the hour after each city's latest, for cities with a full week of rows."""
    latest = top_n_per_group(
        with_target(hourly), ["city"], [F.desc("hour_bucket")], HISTORY_HOURS
    )
    history_exprs = [
        F.expr(f"max(y) FILTER (WHERE position = {hours})") for hours in LAGS
    ] + [
        snap_to_zero(F.expr(f"{agg_fn}(y) FILTER (WHERE position <= {window_size})"))
        for window_size in ROLLING_WINDOWS
        for agg_fn in ("avg", "stddev_samp")
    ]
    next_hour_df = latest.groupBy("city").agg(
        F.count("y").alias("rows"),
        add_hours(F.max("hour_bucket"), 1).alias("hour_bucket"),
        *[
            expr.alias(name)
            for name, expr in zip(HISTORY_FEATURES, history_exprs, strict=True)
        ],
    )
    next_hour_df = next_hour_df.filter(F.col("rows") == HISTORY_HOURS)
    return with_calendar_features(next_hour_df).select("city", "hour_bucket", *FEATURES)
