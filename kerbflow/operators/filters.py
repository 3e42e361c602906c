"""Optional filters shared across reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.measures import COMPLETED, has_status
from kerbflow.functions.times import timestamp_literal

# Sentinel values that clients send to disable the city filter.
ALL_CITIES_VALUES = (None, "", "All")


def filter_by_city(df: DataFrame, city: str | None) -> DataFrame:
    """Filter by exact match on ``city``, or return all rows if it is None, empty or ``All``."""
    return df if city in ALL_CITIES_VALUES else df.filter(F.col("city") == city)


def lookback_start(days: int, as_of: datetime | None = None) -> datetime:
    """Return the timestamp ``days`` before ``as_of``, which defaults to now."""
    return (as_of or datetime.now()) - timedelta(days=days)


def filter_recent(
    rides: DataFrame, days: int | None, as_of: datetime | None = None
) -> DataFrame:
    """Keep rides requested at or after ``as_of`` minus ``days``, with no upper bound.

    Returns all rides if ``days`` is None. Tables partitioned by ``request_date`` are also filtered
    on that column for partition pruning, since Spark does not infer it from ``request_ts``.
    """
    if days is None:
        return rides
    start = timestamp_literal(lookback_start(days, as_of))
    if "request_date" in rides.columns:
        rides = rides.filter(F.col("request_date") >= start.cast("date"))
    return rides.filter(F.col("request_ts") >= start)


def filter_completed(rides: DataFrame) -> DataFrame:
    """Keep only completed rides."""
    return rides.filter(has_status(COMPLETED))
