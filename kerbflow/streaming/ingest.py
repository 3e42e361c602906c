"""Streaming ingestion into the ride store, from the live feed and from incoming ride files.

Both jobs insert only keys missing from the target tables, so retried batches are idempotent. They
deduplicate against the stored rides and keep no state in Spark.
"""

from functools import partial

from pyspark.sql import DataFrame

from kerbflow.functions.measures import ride_count
from kerbflow.operators.corrections import split_valid_invalid
from kerbflow.operators.ride_lines import validate_lines, count_lines_per_file
from kerbflow.plans.fresh_ids import reassign_conflicting_ids
from kerbflow.plans.load import append_dimensions, quarantine_and_deduplicate
from kerbflow.sources.ride_files import with_line_numbers
from kerbflow.sources.store import RideStore
from kerbflow.sources.table import Table
from kerbflow.streaming.job import StreamingJob
from kerbflow.support.joins import get_new_records
from kerbflow.support.scratch import staging
from kerbflow.support.session import run_concurrently


def _append_new_rides(table: Table, records: DataFrame) -> None:
    table.append(get_new_records(records, table.read(), "ride_id"))


def feed_ingest(feed: DataFrame, store: RideStore) -> StreamingJob:
    """Append each feed ride exactly once, however late, and quarantine invalid records."""

    def sink(batch_df: DataFrame, _batch_id: int) -> None:
        with staging(store.spark) as stage:
            valid_df, invalid_df = split_valid_invalid(stage(batch_df))
            reassign_conflicting_ids(store, valid_df)
            run_concurrently(
                store.spark,
                partial(_append_new_rides, store.bad_records, invalid_df),
                partial(_append_new_rides, store.rides, valid_df),
            )

    return StreamingJob(feed, sink, store.rides, f"{store.path}/_checkpoints/feed")


def file_ingest(lines: DataFrame, store: RideStore) -> StreamingJob:
    """Ingest incoming ride files using the batch load logic, and log line counts per file."""

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = with_line_numbers(batch_df)
        with staging(store.spark) as stage:
            validated_df = stage(validate_lines(batch_df))
            new_rides = quarantine_and_deduplicate(store, validated_df)

            def write_load_log() -> None:
                if batch_id <= store.load_log.progress("batch", -1):
                    return
                loaded_counts = new_rides.groupBy("file_name").agg(
                    ride_count("rides_loaded")
                )
                log_df = (
                    count_lines_per_file(batch_df, validated_df)
                    .join(loaded_counts, "file_name", "left")
                    .fillna(0)
                )
                duplicates_expr = (
                    "data_lines - invalid_lines - rides_loaded AS repeated_lines"
                )
                store.load_log.append(
                    log_df.selectExpr("*", duplicates_expr), batch=batch_id
                )

            # Write the load log first: once the rides are stored, a retry of this batch can no
            # longer determine which lines were new.
            run_concurrently(
                store.spark,
                write_load_log,
                partial(append_dimensions, store, new_rides),
            )
            store.rides.append(new_rides)

    return StreamingJob(lines, sink, store.load_log, f"{store.path}/_checkpoints/files")
