"""Reports formatted for dashboard clients, computed for all cities at once.

Rates are fractions and amounts are doubles. Limits apply per city, so each city's rows match the
underlying report filtered to that city.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.measures import coalesce_zero
from kerbflow.operators.drivers import driver_totals, scorecard_rows, top_earners_first
from kerbflow.operators.filters import filter_recent
from kerbflow.operators.hotspots import cell_ranking_order, count_rides_per_cell
from kerbflow.operators.revenue import aggregate_daily_revenue
from kerbflow.operators.surge import hourly_surge
from kerbflow.support.ranking import top_n_per_group


def _percent_to_fraction(percent_col: str) -> Column:
    return (F.col(percent_col) / 100).cast("double")


def build_revenue_chart(rides: DataFrame) -> DataFrame:
    """Return revenue per city and date, with the city's total on every row."""
    city_total = coalesce_zero(F.sum("revenue").over(Window.partitionBy("city")))
    return aggregate_daily_revenue(rides).select(
        "city",
        F.col("day").alias("date"),
        F.col("revenue").cast("double").alias("daily_revenue"),
        city_total.cast("double").alias("total_revenue"),
    )


def surge_points(rides: DataFrame, limit: int = 500) -> DataFrame:
    """Return average surge and cancellation rate for each city's most recent hours."""
    return top_n_per_group(
        hourly_surge(rides), ["city"], [F.desc("hour_bucket")], limit
    ).select(
        "city",
        "hour_bucket",
        F.col("avg_surge").cast("double").alias("surge_multiplier"),
        _percent_to_fraction("cancel_rate_pct").alias("cancellation_rate"),
    )


def build_driver_tab(
    drivers: DataFrame, rides: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the top-earning drivers for each home city."""
    scorecards = scorecard_rows(drivers, driver_totals(rides))
    return top_n_per_group(scorecards, ["city"], top_earners_first(), limit).select(
        "city",
        "position",
        "driver_id",
        F.col("avg_rating").cast("double").alias("rating"),
        F.col("total_earnings").cast("double").alias("earnings"),
        _percent_to_fraction("completion_rate_pct").alias("completion_rate"),
    )


def build_pickup_map(
    rides: DataFrame,
    days: int | None = 7,
    as_of: datetime | None = None,
    limit: int = 200,
) -> DataFrame:
    """Return each city's top pickup cells by recent ride count."""
    cells = count_rides_per_cell(filter_recent(rides, days, as_of))
    return top_n_per_group(cells, ["city"], cell_ranking_order(), limit).select(
        "city",
        F.col("lat_bucket").alias("lat"),
        F.col("lng_bucket").alias("lon"),
        F.col("demand_count").alias("demand_weight"),
    )
