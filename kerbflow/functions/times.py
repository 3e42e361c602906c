"""Wall-clock timestamp arithmetic.

Ride timestamps have no time zone. ``date_trunc`` and ``timestamp_diff`` convert them through the
session time zone, which shifts the hours around DST transitions. These expressions avoid that.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.schemas import TIMESTAMP_NTZ


def tumbling_window_start(duration: str, column: str = "request_ts") -> Column:
    """Return the start of the timestamp's tumbling window. Rows with a null timestamp are dropped."""
    return F.window(column, duration)["start"]


def request_hour() -> Column:
    """Truncate ``request_ts`` to the hour, aliased as ``hour_bucket``."""
    return tumbling_window_start("1 hour").alias("hour_bucket")


def truncate_to_day(column: str = "request_ts") -> Column:
    """Truncate the timestamp to the start of its day, aliased as ``day``."""
    return F.col(column).cast("date").cast(TIMESTAMP_NTZ).alias("day")


def hour_of_day(column: str = "request_ts") -> Column:
    """Extract the hour (0 to 23), aliased as ``hour_of_day``."""
    return F.hour(column).alias("hour_of_day")


def is_weekend(column: str = "request_ts") -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(column) >= 5


def add_hours(column: Column | str, hours: Column | int) -> Column:
    """Add a number of hours, which may be negative, to the timestamp."""
    return F.timestamp_add("HOUR", F.lit(hours), column)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18,6)")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal without any time zone conversion."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast(TIMESTAMP_NTZ)
