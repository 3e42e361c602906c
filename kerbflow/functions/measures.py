"""Metric expressions used by the ride reports.

Sums and ratios stay decimal until the last step, so values are rounded only once and results do
not depend on the order in which partitions are aggregated.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.schemas import MONEY

COMPLETED = "completed"
CANCELLED = "cancelled"
NO_DRIVER = "no_driver"


def has_status(status: str) -> Column:
    """Check whether the ride has exactly this status."""
    return F.col("ride_status") == status


def status_count(status: str) -> Column:
    """Count rides with this status, aliased as ``<status>_rides``."""
    return F.count_if(has_status(status)).alias(f"{status}_rides")


def ride_count(alias: str = "total_rides") -> Column:
    """Count all rides regardless of status."""
    return F.count(F.lit(1)).alias(alias)


def sum_fares(status: str = COMPLETED) -> Column:
    """Sum the final fares of rides with this status; null if there are none."""
    return F.sum(F.when(has_status(status), F.col("final_fare")))


def coalesce_zero(amount: Column) -> Column:
    """Replace a null amount with 0 and cast it to ``MONEY``."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def exact_mean(column: str) -> Column:
    """Average a decimal column to over 20 places; ``avg`` only adds 4 to the input scale."""
    return F.try_divide(F.sum(column), F.count(column))


def mean(column: str) -> Column:
    """Return the unrounded mean of a decimal column's non-null values, as a double."""
    return exact_mean(column).cast("double")


def percent(part: Column, total: Column) -> Column:
    """Compute ``100 * part / total`` in decimal arithmetic; null if ``total`` is zero."""
    return F.try_divide(part.cast("decimal(19,2)") * 100, total)


def round_decimal(value: Column, precision: int, scale: int) -> Column:
    """Round a decimal to ``decimal(precision, scale)``, half away from zero."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def snap_to_zero(value: Column, tolerance: float = 1e-6) -> Column:
    """Replace values smaller in magnitude than ``tolerance`` with 0 to remove rounding error."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
