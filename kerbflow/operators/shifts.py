"""Sessionize each driver's rides into shifts separated by long breaks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.measures import (
    COMPLETED,
    sum_fares,
    coalesce_zero,
    ride_count,
    status_count,
)
from kerbflow.functions.times import tumbling_window_start

# Session gap: a ride requested more than this long after the previous one starts a new shift.
MAX_BREAK_MINUTES = 120


def max_break_interval() -> Column:
    """Return the maximum break within a shift as an interval."""
    return F.expr(f"INTERVAL {MAX_BREAK_MINUTES} MINUTES")


def build_partial_shifts(rides: DataFrame) -> DataFrame:
    """Pre-aggregate each driver's rides into tumbling windows as long as the maximum break.

    A window of that length cannot span two shifts. This leaves at most twelve rows per driver and
    day, even for a fleet account that is continuously active.
    """
    return (
        rides.filter("driver_id IS NOT NULL")
        .groupBy(
            "driver_id",
            tumbling_window_start(f"{MAX_BREAK_MINUTES} minutes").alias("slot"),
        )
        .agg(
            F.min("request_ts").alias("shift_start"),
            F.max("request_ts").alias("shift_end"),
            ride_count(),
            status_count(COMPLETED),
            coalesce_zero(sum_fares()).alias("earnings"),
        )
        .drop("slot")
    )


def merge_partial_shifts(partial_shifts: DataFrame) -> DataFrame:
    """Merge partial or complete shifts that overlap or are at most the maximum break apart."""
    driver_window = Window.partitionBy("driver_id").orderBy("shift_start", "shift_end")
    previous_max_end = F.max("shift_end").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_shifts.withColumn(
            "after_break",
            F.col("shift_start") > previous_max_end + max_break_interval(),
        )
        .withColumn("shift", F.count_if("after_break").over(driver_window))
        .groupBy("driver_id", "shift")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("total_rides").alias("total_rides"),
            F.sum("completed_rides").alias("completed_rides"),
            coalesce_zero(F.sum("earnings")).alias("earnings"),
        )
        .drop("shift")
    )


def driver_shifts(rides: DataFrame) -> DataFrame:
    """Return one row per driver and shift, with ride counts and earnings."""
    return merge_partial_shifts(build_partial_shifts(rides))
