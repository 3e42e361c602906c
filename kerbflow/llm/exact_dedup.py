"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each pass takes the next byte prefix (the radix digit) of every
unresolved text and splits its group by that prefix. A group is resolved when it has one row or its
texts are exhausted. Texts are compared byte for byte, so hash collisions cannot cause false matches.

The first pass resolves most documents. The prefix length then grows geometrically, so the number of
passes is logarithmic in the longest common prefix, and each pass carries only the remaining suffix
of unresolved texts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.corpus import doc_id, normalize_whitespace, row_key
from kerbflow.llm.frames import replicate_rows
from kerbflow.support.joins import with_group_aggregates
from kerbflow.support.scratch import materialize_to_parquet

INITIAL_PREFIX_BYTES = 64
PREFIX_GROWTH_FACTOR = 16
# Keeps the prefix's end position within the 32-bit range that ``substring`` accepts.
MAX_PREFIX_BYTES = 2**30


def _split_groups_by_prefix(
    df: DataFrame, prefix_bytes: int, label: Column, ended: Column
) -> DataFrame:
    """Split each ``group`` by its next ``prefix_bytes`` bytes, nulling ``rest`` for resolved rows.

    The result is materialized so that each row's new ``serial`` is stable across executor loss.
    """
    prefixed_df = df.withColumns(
        {
            "digit": F.substring("rest", 1, prefix_bytes),
            "rest": F.substr("rest", F.lit(prefix_bytes + 1)),
        }
    )
    aggregates = {
        "group_size": F.count("*"),
        "leader": F.min(F.struct(F.isnull("id").alias("last"), "id", "serial")),
    }
    grouped_df = with_group_aggregates(
        prefixed_df, ["group", "digit"], aggregates, spread_by=["id", "serial"]
    )
    return materialize_to_parquet(
        grouped_df.select(
            "row",
            "id",
            "group_size",
            F.col("leader.id").alias("keep_id"),
            (F.col("serial") == F.col("leader.serial")).alias("kept"),
            label.alias("group"),
            F.when((F.col("group_size") > 1) & ~ended, F.col("rest")).alias("rest"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )


def group_exact_duplicates(
    docs: DataFrame, first_digit_bytes: int = INITIAL_PREFIX_BYTES
) -> DataFrame:
    """Return every row of ``docs`` without ``text``, adding ``keep_id``, ``group_size`` and ``kept``.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space;
    null is treated as empty. Exactly one row per group is marked ``kept``: the one with the smallest
    id, with ties broken arbitrarily. ``keep_id`` is that row's id, and is null only if every id in
    the group is null.
    """
    input_df = docs.drop("keep_id", "group_size", "kept")
    pending_df = input_df.select(
        F.struct("*").dropFields("text").alias("row"),
        doc_id().alias("id"),
        normalize_whitespace().cast("binary").alias("rest"),
        F.lit(0).alias("group"),
        F.lit(0).alias("serial"),
    )
    # Rows have no unique ``serial`` yet to label groups or break ties, so the first pass resolves
    # only single-row groups.
    prefix_bytes = first_digit_bytes
    passes = [
        _split_groups_by_prefix(
            pending_df, prefix_bytes, label=F.col("digit"), ended=F.lit(False)
        )
    ]
    while not (
        pending_df := passes[-1].filter(F.isnotnull("rest")).drop("group_size")
    ).isEmpty():
        prefix_bytes = min(prefix_bytes * PREFIX_GROWTH_FACTOR, MAX_PREFIX_BYTES)
        passes.append(
            _split_groups_by_prefix(
                pending_df,
                prefix_bytes,
                F.col("leader.serial"),
                F.length("digit") < prefix_bytes,
            )
        )
    resolved_dfs = [
        pass_df.filter(F.isnull("rest")).select(
            "row.*", "keep_id", "group_size", "kept"
        )
        for pass_df in passes
    ]
    return reduce(DataFrame.union, resolved_dfs)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``group_exact_duplicates`` marks as ``kept``, unchanged."""
    groups_df = group_exact_duplicates(
        docs.select("doc_id", "text", row_key().alias("key"))
    )
    copy_counts_df = groups_df.filter("kept").select("key", F.lit(1).alias("copies"))
    return replicate_rows(docs, row_key(), copy_counts_df)
