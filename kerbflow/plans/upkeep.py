"""Update existing rows: apply ride corrections and refresh driver ratings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.corrections import (
    get_latest_updates,
    filter_newer_updates,
    split_valid_invalid,
)
from kerbflow.operators.dimensions import refresh_drivers
from kerbflow.sources.store import RideStore
from kerbflow.sources.table import Table
from kerbflow.support.joins import broadcast_if_small, semi_join_stored
from kerbflow.support.session import run_concurrently


def apply_corrections(store: RideStore, updates: DataFrame) -> DataFrame:
    """Upsert each ride's latest valid update into the rides table and quarantine invalid updates.

    Accepted updates are appended to a write-ahead log, which is then applied to the rides. As a
    result, stale out-of-order updates are ignored even across runs, and a run that fails between
    the two writes is completed by the next. Only the day partitions holding the old or new version
    of a corrected ride are rewritten.

    Returns the ``ride_id``, ``update_id`` and ``outcome`` of the updates that this run applied.
    """
    valid, invalid = split_valid_invalid(updates)
    accepted = filter_newer_updates(get_latest_updates(valid), store.corrections.read())
    rejected = invalid.join(store.bad_updates.read(), "update_id", "left_anti")
    run_concurrently(
        store.spark,
        lambda: store.bad_updates.append(rejected),
        lambda: store.corrections.append(accepted),
    )

    log_folders = store.corrections.folders()
    backlog = store.corrections.read_folders(
        log_folders[store.rides.progress("corrections") :]
    )
    pending = get_latest_updates(backlog)
    stored_keys = store.rides.read().select("ride_id", "request_ts")
    stale_keys = broadcast_if_small(semi_join_stored(stored_keys, backlog, "ride_id"))
    store.rides.merge(
        pending, ["ride_id"], stale=stale_keys, corrections=len(log_folders)
    )

    updated = stale_keys.select("ride_id", F.lit("updated").alias("outcome"))
    applied = pending.select("ride_id", "update_id").join(updated, "ride_id", "left")
    return applied.fillna("inserted", "outcome")


def refresh_driver_ratings(
    drivers: Table,
    rides: DataFrame,
    active_days: int = 30,
    as_of: datetime | None = None,
) -> DataFrame:
    """Update the stored drivers from their rides, and return them with a ``changed`` flag."""
    previous_drivers = drivers.read()
    drivers.replace(refresh_drivers(previous_drivers, rides, active_days, as_of))
    tracked_fields = F.struct("rating", "is_active")
    return (
        drivers.read()
        .join(
            previous_drivers.select("driver_id", tracked_fields.alias("before")),
            "driver_id",
        )
        .withColumn("changed", tracked_fields != F.col("before"))
        .drop("before")
    )
