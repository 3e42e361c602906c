"""Generate surrogate ids for rides from files that have no ``ride_id`` column.

An id is recorded before its ride is written, so a replayed line maps to the same id and is skipped
as a duplicate. Upstream systems may use any id, including one issued here. On such a collision the
earlier ride is reassigned a new id, and both rides are kept.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.ride_keys import filter_with_id, filter_missing_id
from kerbflow.operators.ride_lines import LINE_KEY
from kerbflow.schemas import MIN_ISSUED_ID
from kerbflow.sources.store import RideStore
from kerbflow.support.joins import semi_join_stored
from kerbflow.support.ranking import with_row_numbers
from kerbflow.support.scratch import checkpoint_df

# Lines without an id are the same ride only if their file name, line number and text all match.
LINE_KEY_COLUMNS = [*LINE_KEY, "line_hash"]


def issued_ids(store: RideStore) -> DataFrame:
    """Return every line that has been issued an id, with its current ``ride_id``."""
    reassignments = store.moved_ids.read()
    id_history = store.issued_ids.read().union(reassignments.drop("former_id"))
    return id_history.join(
        reassignments.selectExpr("former_id AS ride_id"), "ride_id", "left_anti"
    )


def with_issued_ids(store: RideStore, lines: DataFrame) -> DataFrame:
    """Fill in each missing ``ride_id`` with the id previously issued for that line, if any."""
    lines_without_id = filter_missing_id(lines).drop("ride_id")
    return filter_with_id(lines).unionByName(
        lines_without_id.join(issued_ids(store), LINE_KEY_COLUMNS, "left")
    )


def _allocate_unused_ids(
    store: RideStore, lines: DataFrame, count: int, incoming: DataFrame
) -> DataFrame:
    """Assign the lines sequential ids from the first entirely unused block of ``count`` ids."""
    tables = (
        store.rides.read(),
        store.issued_ids.read(),
        store.moved_ids.read(),
        incoming,
    )
    ids = reduce(DataFrame.union, [table.select("ride_id") for table in tables])
    used_blocks = ids.filter(f"ride_id > {MIN_ISSUED_ID}").selectExpr(
        f"(ride_id - {MIN_ISSUED_ID + 1}) DIV {count} AS block"
    )
    # Each used block emits block 0 and its successor as candidates, and marks itself as used.
    candidate_blocks = used_blocks.selectExpr(
        "stack(3, 0L, false, block + 1, false, block, true) AS (block, used)"
    )
    free_blocks = (
        candidate_blocks.groupBy("block")
        .agg(F.bool_or("used").alias("used"))
        .filter("NOT used")
    )
    (first_free_block,) = free_blocks.agg(F.min("block")).first()
    return with_row_numbers(
        lines,
        LINE_KEY_COLUMNS,
        "ride_id",
        after=MIN_ISSUED_ID + (first_free_block or 0) * count,
    )


def issue_ids(store: RideStore, rides: DataFrame) -> None:
    """Record a new id, unused by any stored or incoming ride, for each line that lacks one."""
    unassigned_lines = filter_missing_id(
        with_issued_ids(store, filter_missing_id(rides))
    ).select(*LINE_KEY_COLUMNS)
    if count := unassigned_lines.count():
        store.issued_ids.append(
            _allocate_unused_ids(store, unassigned_lines, count, rides)
        )


def _apply_id_reassignments(store: RideStore) -> None:
    """Apply any recorded id reassignments that are still pending to the stored rides."""
    recorded_folders = store.moved_ids.folders()
    if pending_folders := recorded_folders[store.rides.progress("moves") :]:
        reassignments = store.moved_ids.read_folders(pending_folders)
        reassignments = reassignments.selectExpr(
            "ride_id AS new_id", "former_id AS ride_id"
        )
        stale_rides = checkpoint_df(
            semi_join_stored(store.rides.read(), reassignments, "ride_id")
        )
        reassigned_rides = stale_rides.join(reassignments, "ride_id").withColumn(
            "ride_id", F.col("new_id")
        )
        store.rides.merge(
            reassigned_rides,
            ["ride_id"],
            stale=stale_rides,
            moves=len(recorded_folders),
        )


def reassign_conflicting_ids(store: RideStore, incoming: DataFrame) -> None:
    """Reassign issued ids that collide with ids in ``incoming``, as those rides are not duplicates.

    Reassignments are recorded before they are applied. If a run fails in between, the next run
    applies them.
    """
    if not store.issued_ids.exists():
        return
    _apply_id_reassignments(store)
    conflicting_ids = semi_join_stored(issued_ids(store), incoming, "ride_id")
    if count := conflicting_ids.count():
        lines_to_reassign = conflicting_ids.withColumnRenamed("ride_id", "former_id")
        store.moved_ids.append(
            _allocate_unused_ids(store, lines_to_reassign, count, incoming)
        )
        _apply_id_reassignments(store)
