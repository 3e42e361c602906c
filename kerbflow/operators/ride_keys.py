"""Deduplication and id assignment that keep ``ride_id`` unique when files repeat or omit ids."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.ride_lines import LINE_KEY
from kerbflow.schemas import RIDE_FILE
from kerbflow.support.joins import semi_join_stored, get_existing_keys
from kerbflow.support.ranking import (
    deduplicate_by_key,
    with_row_numbers,
    top_n_per_group,
)


def filter_with_id(rides: DataFrame) -> DataFrame:
    """Return the valid lines that have a ``ride_id``."""
    return rides.filter("ride_id IS NOT NULL")


def filter_missing_id(rides: DataFrame) -> DataFrame:
    """Return the valid lines from files that have no ``ride_id`` column."""
    return rides.filter("ride_id IS NULL")


def deduplicate_lines(rides: DataFrame) -> DataFrame:
    """Keep the first line per ``ride_id`` in load order, and every line without an id."""
    null_id_key = F.when(F.col("ride_id").isNull(), F.struct(*LINE_KEY))
    deduplicated = top_n_per_group(
        rides.withColumn("alone", null_id_key), ["ride_id", "alone"], LINE_KEY, 1
    )
    return deduplicated.drop("alone", "position")


def get_new_lines(rides: DataFrame, stored_rides: DataFrame) -> DataFrame:
    """Deduplicate as in :func:`deduplicate_lines` and drop lines whose id is already stored."""
    existing_ids = get_existing_keys(stored_rides, rides, "ride_id")
    new_lines = deduplicate_by_key(filter_with_id(rides), "ride_id", LINE_KEY).join(
        existing_ids, "ride_id", "left_anti"
    )
    return new_lines.unionByName(filter_missing_id(rides))


def find_duplicate_lines(rides: DataFrame, stored_rides: DataFrame) -> DataFrame:
    """Return the file name and line number of lines whose id is stored or on an earlier line."""
    ids = filter_with_id(rides).select("ride_id", *LINE_KEY)
    return ids.join(get_new_lines(ids, stored_rides), LINE_KEY, "left_anti").select(
        LINE_KEY
    )


def get_max_ride_id(*tables: DataFrame) -> int:
    """Return the highest ``ride_id`` across the tables, or 0 if there is no positive id."""
    ids = reduce(DataFrame.union, [table.select("ride_id") for table in tables])
    return ids.filter("ride_id > 0").agg(F.max("ride_id")).first()[0] or 0


def assign_ids(rides: DataFrame, stored_rides: DataFrame) -> DataFrame:
    """Assign sequential ids in load order to lines without one, above all stored and input ids."""
    return with_row_numbers(
        filter_missing_id(rides),
        LINE_KEY,
        "ride_id",
        after=get_max_ride_id(rides, stored_rides),
    )


def find_key_conflicts(rides: DataFrame, stored_rides: DataFrame) -> DataFrame:
    """Return ids that are on multiple lines or already stored, with their number of ``versions``.

    One version means exact duplicates; more mean that the records differ in some file column.
    """
    version = F.struct(*RIDE_FILE.names).alias("version")
    incoming_versions = filter_with_id(rides).select(
        version, F.struct(*LINE_KEY).alias("line")
    )
    stored_versions = semi_join_stored(stored_rides, rides, "ride_id").select(version)
    return (
        incoming_versions.unionByName(stored_versions, allowMissingColumns=True)
        .groupBy("version")
        .agg(
            F.count("line").alias("file_lines"),
            F.bool_or(F.col("line").isNull()).alias("stored"),
            F.min("line").alias("line"),
        )
        .groupBy("version.ride_id")
        .agg(
            F.sum("file_lines").alias("file_lines"),
            F.bool_or("stored").alias("stored"),
            F.count("version").alias("versions"),
            F.min("line")["file_name"].alias("first_file"),
            F.min("line")["line_no"].alias("first_line_no"),
        )
        .filter("stored OR file_lines > 1")
    )
