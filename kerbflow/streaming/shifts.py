"""Incremental sessionization of the live feed into driver shifts.

Spark's session windows require either a watermark or complete output mode. Neither suits a feed
where a ride arriving weeks late can still merge two shifts, so the shifts table holds the state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.shifts import (
    merge_partial_shifts,
    max_break_interval,
    build_partial_shifts,
)
from kerbflow.schemas import BIGINT, MONEY, TIMESTAMP_NTZ, record
from kerbflow.sources.table import DATE_PARTITION_COLUMN, Table, partition_by_day
from kerbflow.streaming.feed import deduplicate_feed
from kerbflow.streaming.job import StreamingJob, create_streaming_job
from kerbflow.support.scratch import staging

SHIFTS_SCHEMA = record(
    driver_id=BIGINT,
    shift_start=TIMESTAMP_NTZ,
    shift_end=TIMESTAMP_NTZ,
    total_rides=BIGINT,
    completed_rides=BIGINT,
    earnings=MONEY,
)


def _find_extendable_shifts(table: Table, rides: DataFrame) -> DataFrame:
    """Return the stored shifts that new rides by the same driver could extend."""
    lower_bound = F.min("request_ts") - max_break_interval()
    upper_bound = F.max("request_ts") + max_break_interval()
    (min_date,) = rides.agg(lower_bound.cast("date")).first()
    driver_bounds = rides.groupBy("driver_id").agg(
        lower_bound.alias("earliest"), upper_bound.alias("latest")
    )
    return (
        table.read()
        .filter(F.col(DATE_PARTITION_COLUMN) >= min_date)
        .join(driver_bounds, "driver_id")
        .filter("shift_end >= earliest AND shift_start <= latest")
        .select(*SHIFTS_SCHEMA.names)
    )


def live_shifts(feed: DataFrame, path: str) -> StreamingJob:
    """Maintain one row per driver and shift, including shifts still in progress."""
    # Partition by end date so that partitions before a batch's earliest ride can be pruned.
    table = Table(feed.sparkSession, path, SHIFTS_SCHEMA, partition_by_day("shift_end"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_shifts = build_partial_shifts(batch_df)
        if not table.exists():
            table.append(merge_partial_shifts(partial_shifts), batch=batch_id)
            return
        with staging(table.spark) as stage:
            affected_shifts = stage(_find_extendable_shifts(table, batch_df))
            merged_shifts = stage(
                merge_partial_shifts(affected_shifts.unionByName(partial_shifts))
            )
            table.merge(
                merged_shifts,
                ["driver_id", "shift_start"],
                stale=affected_shifts,
                batch=batch_id,
            )

    rides = deduplicate_feed(
        feed, ["driver_id", "request_ts"], ["ride_status", "final_fare"]
    )
    return create_streaming_job(table, rides, process_batch)
