"""Determine which files to accept when each file is loaded atomically.

Files are processed in name order, and a rejected file's ids remain available to later files. A
file's outcome can therefore depend transitively on earlier files, but only through shared ids.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.ride_keys import filter_with_id
from kerbflow.operators.ride_lines import count_lines_per_file, get_valid_rides
from kerbflow.support.joins import join_lookup, get_existing_keys
from kerbflow.support.scratch import checkpoint_df, staging

# Maximum number of files whose conflicts are resolved per iteration, in a single task.
FILES_PER_ITERATION = 10_000


def _find_id_conflicts(file_ride_ids: DataFrame) -> DataFrame:
    """Return one row per file and conflict (``dispute``), a set of files that share an id.

    Ids shared by the same set of files resolve identically, so the lowest one represents them all.
    The output size therefore scales with the overlaps between files, not with the number of rides.
    """
    files_per_id = file_ride_ids.groupBy("ride_id").agg(
        F.sort_array(F.collect_set("file_name")).alias("files")
    )
    by_file_set = files_per_id.filter(F.size("files") > 1).groupBy("files")
    conflicts = by_file_set.agg(F.min("ride_id").alias("dispute"))
    return conflicts.select(F.explode("files").alias("file_name"), "dispute")


def _resolve_conflicts_in_order(disputes: pa.Table) -> pa.Table:
    """Greedily accept files in name order and return the ``winner`` of each resolved conflict."""
    by_file = (
        disputes.group_by("file_name")
        .aggregate([("dispute", "list")])
        .sort_by("file_name")
    )
    winners: dict[int, str] = {}
    for file_name, conflict_ids in zip(
        by_file["file_name"].to_pylist(), by_file["dispute_list"].to_pylist()
    ):
        if winners.keys().isdisjoint(conflict_ids):
            winners |= dict.fromkeys(conflict_ids, file_name)
    return pa.table({"dispute": list(winners), "winner": list(winners.values())})


def _find_superseded_files(file_ride_ids: DataFrame) -> DataFrame:
    """Return the files that share an id with an earlier accepted file.

    Each iteration resolves a batch of the earliest pending files. Any file that conflicts with an
    accepted one is rejected, even outside the batch, and the rest carry over to the next iteration.
    """
    rejected_files = file_ride_ids.select("file_name").limit(0)
    with staging(file_ride_ids.sparkSession) as stage:
        conflicts = stage(_find_id_conflicts(file_ride_ids))
        while not conflicts.isEmpty():
            pending_files = (
                conflicts.select("file_name").distinct().orderBy("file_name")
            )
            batch = conflicts.join(
                F.broadcast(pending_files.limit(FILES_PER_ITERATION)), "file_name"
            )
            winners = batch.groupBy().applyInArrow(
                _resolve_conflicts_in_order, "dispute long, winner string"
            )
            resolved = stage(conflicts.join(winners, "dispute"))
            rejected_files = rejected_files.union(
                resolved.filter("file_name != winner").select("file_name")
            )
            conflicts = stage(conflicts.join(resolved, "file_name", "left_anti"))
        return checkpoint_df(rejected_files.distinct())


def filter_loaded_file_lines(lines: DataFrame, file_outcomes: DataFrame) -> DataFrame:
    """Return the lines of files whose ``outcome`` is ``loaded``."""
    loaded_files = file_outcomes.filter("outcome = 'loaded'").select("file_name")
    return join_lookup(lines, loaded_files, ["file_name"], "left_semi")


def compute_file_outcomes(
    lines: DataFrame, validated_lines: DataFrame, stored_rides: DataFrame
) -> DataFrame:
    """Compute the ``outcome`` of loading each file atomically, in name order.

    It is ``invalid`` if any line is invalid; otherwise ``repeated_key`` if an id is duplicated in
    the file, is already stored, or belongs to an earlier accepted file; and otherwise ``loaded``.
    """
    ids = filter_with_id(get_valid_rides(validated_lines)).select(
        "file_name", "ride_id"
    )
    id_counts = ids.groupBy("ride_id", "file_name").count()
    already_stored = id_counts.join(
        get_existing_keys(stored_rides, ids, "ride_id"), "ride_id", "left_semi"
    )
    files_with_duplicates = (
        id_counts.filter("count > 1")
        .union(already_stored)
        .select("file_name")
        .distinct()
    )

    def mark_rejected(file_outcomes: DataFrame, rejected_files: DataFrame) -> DataFrame:
        flagged = file_outcomes.join(
            rejected_files.withColumn("refused", F.lit(True)), "file_name", "left"
        )
        outcome = F.expr("if(outcome = 'loaded' AND refused, 'repeated_key', outcome)")
        return flagged.withColumn("outcome", outcome).drop("refused")

    file_outcomes = count_lines_per_file(lines, validated_lines).selectExpr(
        "*", "if(invalid_lines > 0, 'invalid', 'loaded') AS outcome"
    )
    file_outcomes = checkpoint_df(mark_rejected(file_outcomes, files_with_duplicates))
    candidate_ids = filter_loaded_file_lines(ids, file_outcomes)
    return mark_rejected(
        file_outcomes, _find_superseded_files(candidate_ids)
    ).selectExpr("*", "if(outcome = 'loaded', data_lines, 0) AS rides_loaded")
