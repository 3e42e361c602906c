"""Rider and driver dimension tables, derived from rides."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.measures import exact_mean, round_decimal
from kerbflow.functions.times import timestamp_literal
from kerbflow.operators.filters import lookback_start

# Placeholder values for rider and driver attributes that ride records do not contain.
RIDER_NAME_PREFIX = "Rider_"
DRIVER_NAME_PREFIX = "Driver_"
RIDER_HOME_CITY = "Delhi"
DEFAULT_RATING = Decimal("4.5")
REGISTRATION_DATE = date(2025, 1, 1)


def _placeholder_name(prefix: str, id_column: str) -> Column:
    return F.concat(F.lit(prefix), F.col(id_column).cast("string"))


def derive_riders(rides: DataFrame) -> DataFrame:
    """Return one row per distinct rider in ``rides``."""
    return (
        rides.select("rider_id")
        .filter("rider_id IS NOT NULL")
        .distinct()
        .select(
            "rider_id",
            _placeholder_name(RIDER_NAME_PREFIX, "rider_id").alias("rider_name"),
            F.lit(RIDER_HOME_CITY).alias("city"),
            F.lit(REGISTRATION_DATE).alias("signup_date"),
        )
    )


def derive_drivers(
    rides: DataFrame, load_order: Sequence[str] = ("ride_id",)
) -> DataFrame:
    """Return one row per driver, with the city and vehicle type of their first loaded ride."""
    first_ride = F.min_by(F.struct("city", "vehicle_type"), F.struct(*load_order))
    return (
        rides.filter("driver_id IS NOT NULL")
        .groupBy("driver_id")
        .agg(first_ride.alias("first_ride"))
        .select(
            "driver_id",
            _placeholder_name(DRIVER_NAME_PREFIX, "driver_id").alias("driver_name"),
            "first_ride.*",
            F.lit(DEFAULT_RATING).alias("rating"),
            F.lit(REGISTRATION_DATE).alias("joined_date"),
            F.lit(True).alias("is_active"),
        )
    )


def refresh_drivers(
    drivers: DataFrame,
    rides: DataFrame,
    active_days: int = 30,
    as_of: datetime | None = None,
) -> DataFrame:
    """Recompute each driver's rating and active flag from their rides.

    Drivers with no rated rides keep their existing rating.
    """
    driver_stats = (
        rides.filter("driver_id IS NOT NULL")
        .groupBy("driver_id")
        .agg(
            round_decimal(exact_mean("driver_rating"), 2, 1).alias("earned_rating"),
            F.max("request_ts").alias("last_ride"),
        )
    )
    has_recent_ride = F.col("last_ride") >= timestamp_literal(
        lookback_start(active_days, as_of)
    )
    updates = {
        "rating": F.coalesce("earned_rating", "rating"),
        "is_active": F.coalesce(has_recent_ride, F.lit(False)),
    }
    return (
        drivers.join(driver_stats, "driver_id", "left")
        .withColumns(updates)
        .select(*drivers.columns)
    )
