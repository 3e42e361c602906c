"""Load ride files into the store.

A load writes the quarantine table, then riders and drivers, then rides, and the hourly rollup last.
Each write is atomic and inserts only keys missing from its table. Loads are therefore idempotent:
rerunning an interrupted load completes it, and rerunning a completed load is a no-op.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from kerbflow.operators import ride_keys
from kerbflow.operators.dimensions import derive_drivers, derive_riders
from kerbflow.operators.ride_lines import (
    LINE_KEY,
    validate_lines,
    invalid_lines,
    get_valid_rides,
)
from kerbflow.operators.whole_files import (
    filter_loaded_file_lines,
    compute_file_outcomes,
)
from kerbflow.plans.fresh_ids import (
    issue_ids,
    reassign_conflicting_ids,
    with_issued_ids,
)
from kerbflow.plans.rollup import refresh_hourly_demand
from kerbflow.schemas import MIN_ISSUED_ID
from kerbflow.sources.ride_files import read_lines
from kerbflow.sources.store import RideStore
from kerbflow.sources.table import Table
from kerbflow.support import files
from kerbflow.support.joins import broadcast_if_small, get_existing_keys
from kerbflow.support.reporting import report
from kerbflow.support.scratch import checkpoint_df, staging
from kerbflow.support.session import run_concurrently

log = logging.getLogger(__name__)

LastStep = Literal["dimensions", "rides", "rollup"]


def quarantine_lines(store: RideStore, checked: DataFrame) -> None:
    """Quarantine invalid lines with their rejection reasons, skipping those already quarantined."""
    existing = store.bad_lines.read()
    store.bad_lines.append(
        invalid_lines(checked).join(existing, [*LINE_KEY, "line_text"], "left_anti")
    )


def quarantine_and_deduplicate(store: RideStore, checked: DataFrame) -> DataFrame:
    """Quarantine invalid lines from a staged, validated batch and return its new, unique rides.

    Only ids and line numbers are shuffled to find duplicates.
    """
    rides = get_valid_rides(checked)
    reassign_conflicting_ids(store, rides)
    stored_rides = store.rides.read()

    def get_new_rides_with_source_id() -> DataFrame:
        duplicates = broadcast_if_small(
            ride_keys.find_duplicate_lines(rides, stored_rides)
        )
        return ride_keys.filter_with_id(rides).join(duplicates, LINE_KEY, "left_anti")

    def get_new_rides_with_issued_id() -> DataFrame:
        issue_ids(store, rides)
        keyed_rides = with_issued_ids(store, ride_keys.filter_missing_id(rides))
        return keyed_rides.join(
            stored_rides.filter(f"ride_id > {MIN_ISSUED_ID}"), "ride_id", "left_anti"
        )

    quarantine = partial(quarantine_lines, store, checked)
    source_id_rides, issued_id_rides, _ = run_concurrently(
        store.spark,
        get_new_rides_with_source_id,
        get_new_rides_with_issued_id,
        quarantine,
    )
    return source_id_rides.unionByName(issued_id_rides)


def _append_new_members(table: Table, people: DataFrame) -> list[str]:
    return table.append(people.join(table.read(), table.schema.names[0], "left_anti"))


def append_drivers(
    store: RideStore, arrivals: DataFrame, order: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Insert and return new drivers, taking each driver's attributes from their first ride."""
    written_folders = _append_new_members(
        store.drivers, derive_drivers(arrivals, order)
    )
    return store.drivers.read_folders(written_folders)


def append_dimensions(
    store: RideStore, arrivals: DataFrame, order: Sequence[str] = LINE_KEY
) -> None:
    """Insert the riders and drivers of new rides that are missing from the dimension tables."""
    run_concurrently(
        store.spark,
        partial(_append_new_members, store.riders, derive_riders(arrivals)),
        partial(append_drivers, store, arrivals, order),
    )


def load_tables(
    store: RideStore, riders: DataFrame, drivers: DataFrame, rides: DataFrame
) -> None:
    """Load typed tables from a source that enforces keys and constraints, such as a database."""
    initial_folders = store.create().folders()
    _append_new_members(store.riders, riders)
    _append_new_members(store.drivers, drivers)
    with staging(store.spark) as stage:
        rides = stage(rides)
        existing_ids = get_existing_keys(store.rides.read(), rides, "ride_id")
        new_rides = rides.join(existing_ids, "ride_id", "left_anti")
        append_dimensions(store, new_rides, ["ride_id"])
        store.rides.append(new_rides)
    refresh_hourly_demand(store)
    report("Rows loaded", store.rows_added_since(initial_folders))


def load_validated_lines(
    store: RideStore, checked: DataFrame, until: LastStep = "rollup"
) -> DataFrame:
    """Load staged, validated lines through the ``until`` step and report rows added per table.

    Returns the new rides, each with its source file and line number.
    """
    initial_folders = store.create().folders()
    new_rides = quarantine_and_deduplicate(store, checked)
    append_dimensions(store, new_rides)
    if until != "dimensions":
        store.rides.append(new_rides)
    if until == "rollup":
        refresh_hourly_demand(store)
    report("Rows loaded", store.rows_added_since(initial_folders))
    return new_rides


def load_lines(store: RideStore, lines: DataFrame, until: LastStep = "rollup") -> None:
    """Parse the lines once, load the valid ones and quarantine the rest."""
    with staging(store.spark) as stage:
        load_validated_lines(store, stage(validate_lines(lines)), until)


def load_ride_files(spark: SparkSession, input_path: str, store_path: str) -> None:
    """Load the ride files at ``input_path`` and report rows added per table.

    If ``input_path`` does not exist, log a warning and leave the store unchanged.
    """
    if files.exists(spark, input_path):
        load_lines(RideStore(spark, store_path), read_lines(spark, input_path))
    else:
        log.warning("No ride files at %s; nothing was loaded", input_path)


def load_whole_files(store: RideStore, lines: DataFrame) -> DataFrame:
    """Load each file on an all-or-nothing basis and return the outcome per file.

    No rows from a rejected file are written, so it can be fixed and resubmitted. The rollup is not
    updated until its next refresh.
    """
    store.create()
    with staging(store.spark) as stage:
        validated_lines = stage(validate_lines(lines))
        reassign_conflicting_ids(store, get_valid_rides(validated_lines))
        keyed_lines = with_issued_ids(store, validated_lines)
        file_outcomes = checkpoint_df(
            compute_file_outcomes(lines, keyed_lines, store.rides.read())
        )
        rides = filter_loaded_file_lines(
            get_valid_rides(validated_lines), file_outcomes
        )
        issue_ids(store, rides)
        new_rides = with_issued_ids(store, rides)
        append_dimensions(store, new_rides)
        store.rides.append(new_rides)
    return file_outcomes
