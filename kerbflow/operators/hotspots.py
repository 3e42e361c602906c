"""Pickup and drop-off demand aggregated by spatial grid cell."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.grid import CELL_COLUMNS, pickup_cell
from kerbflow.functions.measures import NO_DRIVER, has_status, ride_count
from kerbflow.functions.times import seconds_between, timestamp_literal
from kerbflow.operators.filters import (
    filter_completed,
    filter_by_city,
    lookback_start,
    filter_recent,
)
from kerbflow.support.joins import join_lookup
from kerbflow.support.ranking import sort_and_limit, top_n_per_group
from kerbflow.support.scratch import checkpoint_df


def count_rides_per_cell(rides: DataFrame, half_even: bool = False) -> DataFrame:
    """Count rides per city and pickup cell as ``demand_count``."""
    return rides.groupBy("city", *pickup_cell(half_even)).agg(
        ride_count("demand_count")
    )


def cell_ranking_order() -> list[Column | str]:
    """Return the sort order for cell rankings: demand descending, then city and cell."""
    return [F.desc("demand_count"), "city", *CELL_COLUMNS]


def demand_hotspots(
    rides: DataFrame,
    city: str | None = None,
    days: int | None = 7,
    as_of: datetime | None = None,
    limit: int | None = 200,
    half_even: bool = False,
) -> DataFrame:
    """Return the busiest recent pickup cells. ``limit`` applies across all cities."""
    cell_counts = count_rides_per_cell(
        filter_recent(filter_by_city(rides, city), days, as_of), half_even
    )
    return sort_and_limit(cell_counts, cell_ranking_order(), limit)


def find_heavy_hitter_cells(rides: DataFrame, share: Decimal) -> DataFrame:
    """Return cells with at least ``share`` of their city's rides (up to ``1 / share`` per city)."""
    cell_counts = checkpoint_df(count_rides_per_cell(rides))
    city_totals = cell_counts.groupBy("city").agg(
        F.sum("demand_count").alias("city_rides")
    )
    cell_counts = join_lookup(cell_counts, city_totals, ["city"])
    return cell_counts.filter(
        F.col("demand_count") >= F.col("city_rides") * F.lit(share)
    )


def hotspot_weekly_change(
    rides: DataFrame, as_of: datetime | None = None, limit: int = 20
) -> DataFrame:
    """Return the cells with the largest week-over-week demand growth in each city."""
    is_current_week = F.col("request_ts") >= timestamp_literal(lookback_start(7, as_of))
    growing_cells = (
        filter_recent(rides, 14, as_of)
        .groupBy("city", *pickup_cell())
        .agg(
            F.count_if(is_current_week).alias("recent_count"),
            F.count_if(~is_current_week).alias("previous_count"),
            (F.count_if(is_current_week) - F.count_if(~is_current_week)).alias(
                "growth"
            ),
            F.count_if(is_current_week & has_status(NO_DRIVER)).alias(
                "recent_no_driver"
            ),
        )
        .filter(F.col("growth") > 0)
    )
    return top_n_per_group(
        growing_cells, ["city"], [F.desc("growth"), *CELL_COLUMNS], limit
    ).drop("position")


def trip_flows(rides: DataFrame) -> DataFrame:
    """Aggregate completed trips by city, origin and destination, rounded to 0.01 degrees.

    ``avg_minutes`` excludes trips with a missing timestamp or a negative duration.
    """
    coordinate_columns = {
        "from_lat": "pickup_lat",
        "from_lng": "pickup_lng",
        "to_lat": "drop_lat",
        "to_lng": "drop_lng",
    }
    start, end = F.col("pickup_ts"), F.col("drop_ts")
    duration_seconds = F.when(end >= start, seconds_between(start, end).cast("double"))
    return (
        filter_completed(rides)
        .groupBy(
            "city",
            *[
                F.round(source, 2).alias(alias)
                for alias, source in coordinate_columns.items()
            ]
        )
        .agg(
            ride_count("trips"),
            F.sum("distance_km").cast("decimal(18,2)").alias("total_km"),
            F.sum("final_fare").alias("revenue"),
            (F.avg(duration_seconds) / 60).alias("avg_minutes"),
        )
    )
