"""Ride demand aggregations by city and time.

Every operator first aggregates rides by city and time bucket, so downstream steps scale with the
time range rather than the number of rides.
"""

from datetime import datetime
from decimal import Decimal
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.measures import (
    CANCELLED,
    COMPLETED,
    NO_DRIVER,
    sum_fares,
    mean,
    ride_count,
    status_count,
)
from kerbflow.functions.times import (
    hour_of_day,
    truncate_to_day,
    add_hours,
    request_hour,
    seconds_between,
    timestamp_literal,
)
from kerbflow.operators.filters import filter_by_city, filter_recent
from kerbflow.support.spread import repartition_by_keys

# Time series are gap-filled in blocks of 26 weeks.
BLOCK_HOURS = 26 * 168


def hourly_demand(rides: DataFrame) -> DataFrame:
    """Aggregate requests, completions, mean surge and revenue for each city and hour with rides."""
    return rides.groupBy("city", request_hour()).agg(
        ride_count("ride_requests"),
        status_count(COMPLETED),
        mean("surge_multiplier").alias("avg_surge"),
        sum_fares().alias("revenue"),
    )


def densify_hourly_blocks(hourly: DataFrame, overlap: int = 0) -> DataFrame:
    """Densify each city's hourly series, adding zero-demand rows flagged ``is_gap``.

    The series is partitioned by city and time ``block``, so even a centuries-long gap caused by an
    outlier date is never materialized in a single task. Each block also includes the preceding
    ``overlap`` hours, flagged ``borrowed``.
    """
    epoch_hour = F.floor(
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), F.col("hour_bucket"))
        / 3600
    )
    next_hour = F.lead("first").over(Window.partitionBy("city").orderBy("hour_bucket"))
    blocks_sql = f"sequence(floor(first / {BLOCK_HOURS}), floor((last + {overlap}) / {BLOCK_HOURS}))"
    intervals = (
        hourly.withColumn("first", epoch_hour.cast("long"))
        .withColumn("last", F.coalesce(next_hour - 1, "first"))
        .withColumn("block", F.explode(F.expr(blocks_sql)))
    )
    start = f"block * {BLOCK_HOURS}"
    end = f"(block + 1) * {BLOCK_HOURS} - 1"
    hours_sql = f"sequence(greatest(first, {start} - {overlap}), least(last, {end}))"
    is_observed = F.expr("hour = first")
    return (
        repartition_by_keys(intervals, "city", "block")
        .withColumn("hour", F.explode(F.expr(hours_sql)))
        .select(
            "city",
            add_hours("hour_bucket", F.expr("hour - first")).alias("hour_bucket"),
            F.when(is_observed, F.col("ride_requests"))
            .otherwise(0)
            .alias("ride_requests"),
            F.when(is_observed, F.col("completed_rides"))
            .otherwise(0)
            .alias("completed_rides"),
            F.when(is_observed, F.col("avg_surge")).alias("avg_surge"),
            F.when(is_observed, F.col("revenue")).alias("revenue"),
            (~is_observed).alias("is_gap"),
            "block",
            F.expr(f"hour < {start} AS borrowed"),
        )
    )


def fill_gaps(hourly: DataFrame) -> DataFrame:
    """Add a zero-demand row, flagged ``is_gap``, for each missing hour within a city's series."""
    return densify_hourly_blocks(hourly).drop("block", "borrowed")


def operating_cities(rides: DataFrame) -> DataFrame:
    """Return the ride count and first and last request timestamps for each city with rides."""
    first_request = F.min("request_ts").alias("first_request_ts")
    last_request = F.max("request_ts").alias("last_request_ts")
    return (
        rides.groupBy("city")
        .agg(ride_count(), first_request, last_request)
        .orderBy("city")
    )


def aggregate_by_hour_of_day(rides: DataFrame) -> DataFrame:
    """Aggregate total, completed and cancelled rides and revenue by city and hour of day."""
    return rides.groupBy("city", hour_of_day()).agg(
        ride_count(),
        status_count(COMPLETED),
        status_count(CANCELLED),
        sum_fares().alias("revenue"),
    )


def demand_patterns(rides: DataFrame) -> DataFrame:
    """Return the ride counts from :func:`aggregate_by_hour_of_day`, ordered by city and hour."""
    return (
        aggregate_by_hour_of_day(rides).drop("revenue").orderBy("city", "hour_of_day")
    )


def demand_by_hour(
    rides: DataFrame,
    city: str | None = None,
    days: int | None = 30,
    as_of: datetime | None = None,
    week_start: Literal["sunday", "monday"] = "sunday",
) -> DataFrame:
    """Count recent requests by city, weekday and hour of day; ``week_start`` is weekday 0."""
    if week_start not in ("sunday", "monday"):
        raise ValueError(f"a week starts on 'sunday' or 'monday', not {week_start!r}")
    weekday = (
        F.weekday("request_ts")
        if week_start == "monday"
        else F.dayofweek("request_ts") - 1
    )
    return (
        filter_recent(filter_by_city(rides, city), days, as_of)
        .groupBy("city", hour_of_day(), weekday.alias("day_of_week"))
        .agg(ride_count("total_requests"))
        .orderBy("city", "day_of_week", "hour_of_day")
    )


def daily_demand(rides: DataFrame) -> DataFrame:
    """Count rides by status for each city and day, with the peak hour (earliest on a tie)."""
    statuses = (COMPLETED, CANCELLED, NO_DRIVER)
    status_cols = [f"{status}_rides" for status in statuses]
    hourly = rides.groupBy("city", request_hour()).agg(
        ride_count(), *map(status_count, statuses)
    )
    peak_sort_key = F.struct(-F.col("total_rides"), "hour_bucket")
    return hourly.groupBy("city", truncate_to_day("hour_bucket")).agg(
        *[F.sum(name).alias(name) for name in ("total_rides", *status_cols)],
        F.sum(F.col("total_rides") - sum(map(F.col, status_cols))).alias("other_rides"),
        F.min_by(F.hour("hour_bucket"), peak_sort_key).alias("peak_hour"),
        F.max("total_rides").alias("peak_rides"),
    )


def rush_hours(rides: DataFrame, factor: Decimal = Decimal("1.3")) -> DataFrame:
    """Flag hours of day whose ride count exceeds ``factor`` times the city's 24-hour average."""
    city_rides = F.sum("total_rides").over(Window.partitionBy("city"))
    extrapolated_rides = F.col("total_rides") * 24
    return aggregate_by_hour_of_day(rides).select(
        "city",
        "hour_of_day",
        "total_rides",
        (extrapolated_rides / city_rides).alias("load_factor"),
        (extrapolated_rides > city_rides * F.lit(factor)).alias("is_rush"),
    )


def compute_baseline_demand(rides: DataFrame) -> DataFrame:
    """Count historical rides for all 24 hours of each city and weekday (Monday = 0) with rides.

    ``past_dates`` is the number of distinct dates with rides for that city and weekday, so
    ``past_rides / past_dates`` is the expected demand.
    """
    hourly_sums = [
        F.sum(F.when(F.hour("hour_bucket") == h, F.col("rides"))) for h in range(24)
    ]
    return (
        rides.groupBy("city", request_hour())
        .agg(ride_count("rides"))
        .groupBy("city", F.weekday("hour_bucket").alias("day_of_week"))
        .agg(
            F.count_distinct(F.col("hour_bucket").cast("date")).alias("past_dates"),
            F.array(*hourly_sums).alias("by_hour"),
        )
        .select("*", F.posexplode("by_hour").alias("hour_of_day", "past_rides"))
        .fillna(0, "past_rides")
        .select("city", "day_of_week", "hour_of_day", "past_rides", "past_dates")
    )
