"""Revenue metrics, where revenue is the sum of the final fares of completed rides."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.measures import (
    COMPLETED,
    sum_fares,
    mean,
    coalesce_zero,
    percent,
    ride_count,
    round_decimal,
    status_count,
)
from kerbflow.functions.times import truncate_to_day
from kerbflow.operators.filters import filter_completed, filter_by_city
from kerbflow.schemas import MONEY


def aggregate_daily_revenue(rides: DataFrame) -> DataFrame:
    """Aggregate ride count and revenue per day and city. Revenue is null if no ride completed."""
    return rides.groupBy(truncate_to_day(), "city").agg(
        ride_count(), sum_fares().alias("revenue")
    )


def _growth_pct() -> Column:
    previous_revenue = F.lag("revenue").over(Window.partitionBy("city").orderBy("day"))
    return percent(F.col("revenue") - previous_revenue, previous_revenue)


def with_daily_growth(daily_revenue: DataFrame) -> DataFrame:
    """Add ``pct_growth_dod``, the percent change from the city's previous row, to two decimals.

    It is null on a city's first row, if the previous revenue is zero, or if either revenue is null.
    """
    return daily_revenue.withColumn(
        "pct_growth_dod", round_decimal(_growth_pct(), 22, 2)
    )


def revenue_trend(rides: DataFrame, city: str | None = None) -> DataFrame:
    """Return daily revenue per city with its day-over-day growth."""
    daily_revenue = aggregate_daily_revenue(filter_by_city(rides, city)).drop(
        "total_rides"
    )
    return with_daily_growth(daily_revenue).orderBy("city", "day")


def completed_revenue_trend(rides: DataFrame, city: str | None = None) -> DataFrame:
    """Return the revenue trend for days with completed rides only, so growth skips other days."""
    daily_revenue = aggregate_daily_revenue(
        filter_completed(filter_by_city(rides, city))
    ).drop("total_rides")
    return daily_revenue.withColumn(
        "pct_growth_dod", _growth_pct().cast("double")
    ).orderBy("city", "day")


def revenue_by_city(rides: DataFrame) -> DataFrame:
    """Rank cities by revenue, with the mean fare and driver rating of their completed rides."""
    return (
        filter_completed(rides)
        .groupBy("city")
        .agg(
            F.sum("final_fare").alias("total_revenue"),
            mean("final_fare").alias("avg_fare"),
            mean("driver_rating").alias("avg_driver_rating"),
        )
        .orderBy(F.desc("total_revenue"), "city")
    )


def revenue_breakdown(rides: DataFrame) -> DataFrame:
    """Roll up revenue by city, vehicle and payment type; ``level`` counts the grouping keys."""
    group_keys = ("city", "vehicle_type", "payment_type")
    # Pre-aggregate at the finest grain, because a rollup copies each input row once per level.
    pre_aggregated = (
        filter_completed(rides)
        .groupBy(*group_keys)
        .agg(
            ride_count(),
            F.sum("final_fare").alias("fares"),
            F.sum("base_fare").alias("bases"),
        )
    )
    measures = {
        "completed_rides": F.sum("total_rides"),
        "revenue": F.sum("fares").cast(MONEY),
        "base_revenue": F.sum("bases").cast(MONEY),
        "above_base": (F.sum("fares") - F.sum("bases")).cast(MONEY),
    }
    level = (len(group_keys) - F.bit_count(F.grouping_id())).alias("level")
    return (
        pre_aggregated.rollup(*group_keys)
        .agg(level, *[measure.alias(name) for name, measure in measures.items()])
        .select("level", *group_keys, *measures)
    )


def platform_kpis(rides: DataFrame, city: str | None = None) -> DataFrame:
    """Return one row of KPIs: active cities, ride counts, revenue and the latest request time."""
    city_totals = (
        filter_by_city(rides, city)
        .groupBy("city")
        .agg(
            ride_count(),
            status_count(COMPLETED),
            sum_fares().alias("revenue"),
            F.max("request_ts").alias("last_request_ts"),
        )
    )
    return city_totals.agg(
        F.count("city").alias("active_cities"),
        F.zeroifnull(F.sum("total_rides")).alias("total_rides"),
        F.zeroifnull(F.sum("completed_rides")).alias("completed_rides"),
        coalesce_zero(F.sum("revenue")).alias("total_revenue"),
        F.max("last_request_ts").alias("last_request_ts"),
    )
