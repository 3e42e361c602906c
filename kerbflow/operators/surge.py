"""Surge pricing metrics and their relationship to cancellations."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.measures import (
    CANCELLED,
    NO_DRIVER,
    exact_mean,
    sum_fares,
    coalesce_zero,
    percent,
    ride_count,
    round_decimal,
    status_count,
    snap_to_zero,
)
from kerbflow.functions.times import add_hours, request_hour
from kerbflow.operators.filters import filter_by_city
from kerbflow.schemas import MONEY
from kerbflow.support.ranking import sort_and_limit

# A period is high-surge if its unrounded mean surge is strictly above this value.
HIGH_SURGE_THRESHOLD = Decimal("1.2")


def surge_by_period(rides: DataFrame, period: Column) -> DataFrame:
    """Aggregate surge, ride counts and revenue per city and period.

    ``avg_surge`` and ``cancel_rate_pct`` are unrounded decimals.
    """
    totals = rides.groupBy("city", period).agg(
        exact_mean("surge_multiplier").alias("avg_surge"),
        F.max("surge_multiplier").alias("max_surge"),
        ride_count(),
        status_count(CANCELLED),
        sum_fares().alias("revenue"),
    )
    cancel_rate = percent(F.col("cancelled_rides"), F.col("total_rides"))
    return totals.withColumn("cancel_rate_pct", cancel_rate)


def hourly_surge(rides: DataFrame) -> DataFrame:
    """Return mean surge and cancellation rate per city and hour, rounded to two decimals."""
    return surge_by_period(rides, request_hour()).select(
        "city",
        "hour_bucket",
        round_decimal(F.col("avg_surge"), 3, 2).alias("avg_surge"),
        round_decimal(F.col("cancel_rate_pct"), 5, 2).alias("cancel_rate_pct"),
    )


def surge_analysis(
    rides: DataFrame, city: str | None = None, limit: int | None = 500
) -> DataFrame:
    """Return the latest rows of :func:`hourly_surge`. ``limit`` applies across all cities."""
    return sort_and_limit(
        hourly_surge(filter_by_city(rides, city)),
        [F.desc("hour_bucket"), "city"],
        limit,
    )


def surge_detail(
    rides: DataFrame, city: str | None = None, limit: int | None = 500
) -> DataFrame:
    """Return the same rows as :func:`surge_analysis`, unrounded and with ride counts."""
    hourly_stats = surge_by_period(filter_by_city(rides, city), request_hour()).select(
        "city",
        "hour_bucket",
        F.col("avg_surge").cast("double"),
        "total_rides",
        "cancelled_rides",
        F.col("cancel_rate_pct").cast("double"),
    )
    return sort_and_limit(hourly_stats, [F.desc("hour_bucket"), "city"], limit)


def _filter_high_surge_hours(rides: DataFrame, threshold: Decimal) -> DataFrame:
    return surge_by_period(rides, request_hour()).filter(F.col("avg_surge") > threshold)


def high_surge_hours(
    rides: DataFrame, threshold: Decimal = HIGH_SURGE_THRESHOLD
) -> DataFrame:
    """Return every city-hour whose mean surge exceeds the threshold, highest first."""
    hourly_stats = _filter_high_surge_hours(rides, threshold).select(
        "city",
        "hour_bucket",
        round_decimal(F.col("avg_surge"), 3, 2).alias("avg_surge"),
        F.col("cancel_rate_pct").cast("double"),
    )
    return hourly_stats.orderBy(F.desc("avg_surge"), "city", "hour_bucket")


def surge_episodes(
    rides: DataFrame, threshold: Decimal = HIGH_SURGE_THRESHOLD
) -> DataFrame:
    """Group each city's consecutive high-surge hours into episodes."""
    # Gaps and islands: subtracting the row number gives consecutive hours the same group key.
    row_number = F.row_number().over(Window.partitionBy("city").orderBy("hour_bucket"))
    return (
        _filter_high_surge_hours(rides, threshold)
        .withColumn("episode", add_hours("hour_bucket", -row_number))
        .groupBy("city", "episode")
        .agg(
            F.min("hour_bucket").alias("first_hour"),
            F.max("hour_bucket").alias("last_hour"),
            F.count("hour_bucket").alias("hours"),
            F.max("avg_surge").cast("double").alias("peak_surge"),
            F.sum("total_rides").alias("total_rides"),
            F.sum("cancelled_rides").alias("cancelled_rides"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
        .drop("episode")
    )


def surge_cancel_correlation(rides: DataFrame) -> DataFrame:
    """Compute each city's Pearson correlation between hourly mean surge and cancellation rate.

    Hours without a surge value are excluded. The result is null if either series is constant.
    """
    surge = F.col("avg_surge").cast("double")
    cancel_rate = F.when(
        surge.isNotNull(), F.col("cancelled_rides") / F.col("total_rides")
    )
    both_vary = (F.min(surge) < F.max(surge)) & (
        F.min(cancel_rate) < F.max(cancel_rate)
    )
    # Computed manually because ``corr`` raises on a constant series in ANSI mode.
    pearson = F.try_divide(
        F.covar_pop(surge, cancel_rate), F.stddev_pop(surge) * F.stddev_pop(cancel_rate)
    )
    return (
        surge_by_period(rides, request_hour())
        .groupBy("city")
        .agg(
            F.count(surge).alias("hours"),
            F.when(both_vary, snap_to_zero(pearson, 1e-9)).alias("correlation"),
        )
    )


def cancel_rate_by_surge(rides: DataFrame) -> DataFrame:
    """Aggregate cancellations and lost fares per city and surge level, floored to one decimal."""
    surge_level = (
        F.floor("surge_multiplier", 1).cast("decimal(3,1)").alias("surge_level")
    )
    return (
        rides.filter(F.col("surge_multiplier").isNotNull())
        .groupBy("city", surge_level)
        .agg(
            ride_count(),
            status_count(CANCELLED),
            status_count(NO_DRIVER),
            (status_count(CANCELLED) / ride_count()).alias("cancellation_rate"),
            coalesce_zero(sum_fares(CANCELLED)).alias("cancelled_fares"),
        )
    )
