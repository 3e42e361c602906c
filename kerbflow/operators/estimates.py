"""Approximate distinct counts and quantiles using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.measures import ride_count
from kerbflow.functions.times import truncate_to_day, seconds_between
from kerbflow.operators.drivers import driver_earnings
from kerbflow.operators.filters import filter_completed

# 2^14 registers take 16 KB and give a standard error of 0.8%, so a 5% error is about six sigma.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def daily_active_users(rides: DataFrame) -> DataFrame:
    """Count rides and estimate distinct riders and drivers per city and day."""
    return rides.groupBy("city", truncate_to_day()).agg(
        ride_count(),
        F.hll_sketch_estimate(_hll_sketch("rider_id")).alias("active_riders"),
        F.hll_sketch_estimate(_hll_sketch("driver_id")).alias("active_drivers"),
    )


def build_daily_rider_sketches(rides: DataFrame) -> DataFrame:
    """Build a ride count and rider HLL sketch per city and day, mergeable over any date range."""
    return rides.groupBy("city", truncate_to_day()).agg(
        ride_count(), _hll_sketch("rider_id").alias("riders")
    )


def estimate_rolling_riders(
    sketches: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Sum rides and estimate distinct riders over trailing calendar days, from daily sketches."""
    by_date = Window.partitionBy("city").orderBy(F.unix_date(F.col("day").cast("date")))
    windows = {days: by_date.rangeBetween(1 - days, 0) for days in window_days}
    rides = [
        F.sum("total_rides").over(windows[days]).alias(f"rides_{days}d")
        for days in window_days
    ]
    riders = [
        F.hll_sketch_estimate(F.hll_union_agg("riders").over(window)).alias(
            f"riders_{days}d"
        )
        for days, window in windows.items()
    ]
    return sketches.select("city", "day", *rides, *riders)


def _percentile_map(values: Column, percentiles: Sequence[int]) -> Column:
    """Map each percentile to an input value that approximates it; null if there are no values."""
    estimates = F.percentile_approx(
        values, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return F.map_from_arrays(F.lit(list(percentiles)), estimates)


def earnings_quartiles(drivers: DataFrame, rides: DataFrame) -> DataFrame:
    """Estimate earnings quartiles across all registered drivers with a completed ride."""
    summary = driver_earnings(drivers, rides).agg(
        F.count("earnings").alias("driver_count"),
        _percentile_map(F.col("earnings"), (25, 50, 75)).alias("quartiles"),
    )
    quartiles = summary.select(
        "*", F.explode("quartiles").alias("percentile", "earnings")
    )
    return quartiles.select("percentile", "driver_count", "earnings")


def ride_quantiles(
    rides: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate completed rides' fare, distance and wait (seconds) quantiles by city and vehicle."""
    request_ts = F.col("request_ts")
    pickup_ts = F.col("pickup_ts")
    measures = {
        "fare": F.col("final_fare"),
        "distance": F.col("distance_km"),
        "wait": F.when(pickup_ts >= request_ts, seconds_between(request_ts, pickup_ts)),
    }
    summaries = [
        F.struct(
            F.count(name).alias("value_count"),
            _percentile_map(F.col(name), percentiles).alias("quantiles"),
        ).alias(name)
        for name in measures
    ]
    group_cols = ["city", "vehicle_type"]
    return (
        filter_completed(rides)
        .select(
            *group_cols,
            *[value.cast("double").alias(name) for name, value in measures.items()],
        )
        .groupBy(*group_cols)
        .agg(*summaries)
        .unpivot(group_cols, list(measures), "measure", "summary")
        .select("*", F.explode("summary.quantiles").alias("percentile", "estimate"))
        .select(*group_cols, "measure", "percentile", "summary.value_count", "estimate")
    )
