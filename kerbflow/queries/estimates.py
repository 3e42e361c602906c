"""Approximate reports that may trade a bounded error for speed."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import estimates
from kerbflow.operators.hotspots import find_heavy_hitter_cells
from kerbflow.queries import fragments as sql
from kerbflow.sources.dataset import read_table, read_tables
from kerbflow.sources.table import Table
from kerbflow.support.scratch import create_scratch_folder


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active riders and drivers per city."""
    return estimates.daily_active_users(read_table(spark, data_dir, "rides"))


def approx_rolling_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7- and 30-day distinct riders per city from stored daily sketches."""
    sketches = estimates.build_daily_rider_sketches(
        read_table(spark, data_dir, "rides")
    )
    table = Table(
        spark, create_scratch_folder(spark, "rider-sketches"), sketches.schema
    )
    table.replace(sketches)
    return estimates.estimate_rolling_riders(table.read())


def approx_earnings_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of driver earnings across the platform."""
    return estimates.earnings_quartiles(
        *read_tables(spark, data_dir, "drivers", "rides")
    )


def approx_ride_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare, distance and wait time quantiles per city and vehicle type."""
    return estimates.ride_quantiles(read_table(spark, data_dir, "rides"))


def approx_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickup cells with at least 0.5% of their city's rides.

    The counts are exact. Cells are partially aggregated before the shuffle and their cardinality
    is bounded by geography, so a frequency sketch would add error without reducing cost.
    """
    return find_heavy_hitter_cells(
        read_table(spark, data_dir, "rides"), Decimal("0.005")
    )


NOTABLE_CELLS_SQL = f"""
SELECT * FROM (SELECT city, {sql.CELL}, count(*) AS demand_count FROM rides GROUP BY 1, 2, 3)
JOIN (SELECT city, count(*) AS city_rides FROM rides GROUP BY city) USING (city)
WHERE demand_count * 200 >= city_rides
"""
