"""Pricing rules: expected demand by hour and day of week, allowed surge bands, and the fare formula."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.times import is_weekend

# Demand multipliers as (first hour, last hour, multiplier); the hour ranges cover the whole day.
WEEKDAY_DEMAND_MULTIPLIERS = (
    (0, 5, "0.2"),
    (6, 7, "1.0"),
    (8, 10, "2.2"),
    (11, 17, "1.0"),
    (18, 21, "2.2"),
    (22, 23, "1.0"),
)
WEEKEND_DEMAND_MULTIPLIERS = (
    (0, 10, "0.7"),
    (11, 14, "1.4"),
    (15, 19, "0.7"),
    (20, 23, "2.0"),
)

# Surge bands as (exclusive demand multiplier threshold, minimum surge, maximum surge).
SURGE_BANDS = (
    ("1.8", "1.50", "2.80"),
    ("1.3", "1.10", "1.60"),
    ("0.0", "1.00", "1.10"),
)

# The base fare is a flat fee plus a rate per kilometre.
FLAT_FEE = 35
RATE_PER_KM = 11


def demand_multiplier(timestamp_col: str = "request_ts") -> Column:
    """Return the expected demand for the timestamp's hour and day of week, relative to a baseline hour."""

    def build_hourly_array(hour_ranges: tuple[tuple[int, int, str], ...]) -> Column:
        values = [
            value for first, last, value in hour_ranges for _ in range(first, last + 1)
        ]
        return F.expr(f"array({', '.join(values)})")

    hourly_multipliers = F.when(
        is_weekend(timestamp_col), build_hourly_array(WEEKEND_DEMAND_MULTIPLIERS)
    ).otherwise(build_hourly_array(WEEKDAY_DEMAND_MULTIPLIERS))
    return F.get(hourly_multipliers, F.hour(timestamp_col))


def surge_band(multiplier: Column) -> Column:
    """Return the allowed surge range for a demand multiplier as a ``band_low``/``band_high`` struct."""
    bands = [
        F.when(
            multiplier > Decimal(threshold),
            F.expr(f"({low} AS band_low, {high} AS band_high)"),
        )
        for threshold, low, high in SURGE_BANDS
    ]
    return F.coalesce(*bands)


def base_fare(distance_km: Column) -> Column:
    """Return the trip fare before surge."""
    return distance_km * RATE_PER_KM + FLAT_FEE


def apply_surge(base: Column, surge: Column) -> Column:
    """Return the fare after surge, rounded to two decimal places, or null if the surge is null."""
    return F.round(base * surge, 2)
