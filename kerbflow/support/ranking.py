"""Ranking and row numbering that avoid sorting an entire group or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.support.scratch import checkpoint_df


def sort_and_limit(
    df: DataFrame, order_by: Sequence[Column | str], limit: int | None
) -> DataFrame:
    """Sort by ``order_by`` and return the first ``limit`` rows, or all rows if it is ``None``."""
    sorted_df = df.orderBy(*order_by)
    return sorted_df if limit is None else sorted_df.limit(limit)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark also applies the ``row_number`` limit before the shuffle, so each input partition emits
    at most ``limit`` rows per group, even for hot keys.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key according to ``order_by``."""
    return top_n_per_group(df, [key], order_by, 1).drop("position")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties.

    Each range partition is numbered by its own task, and only per-partition statistics are
    collected to the driver.
    """
    partitioned_df = checkpoint_df(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    offsets, next_number = {0: 0}, after + 1
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_row"), F.count("_row")).collect()
    )
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - min_row_id
        next_number += row_count
    if next_number > 2**63:
        raise OverflowError(f"too few numbers are left after {after}")
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in range(max(offsets) + 1)
    )
    return partitioned_df.withColumn(
        output_col, F.expr(f"_row + array({offsets_sql})[_range]")
    ).drop("_range", "_row")


def with_rank_ranges(
    value_counts: DataFrame, group_col: str, value_col: str, bucket_expr: Column
) -> DataFrame:
    """Add each distinct value's 0-based ``first_rank`` within its group, and the ``group_size``.

    ``value_counts`` has one row per group and value, with its frequency in ``copies``. A value
    occupies that many consecutive ranks starting at ``first_rank``. ``bucket_expr`` must be
    non-decreasing in the value: values are ranked within their bucket, and only the bucket totals
    are accumulated across the group.
    """
    bucketed_df = value_counts.withColumn("_band", bucket_expr)
    group_window = Window.partitionBy(group_col)
    bucket_offsets = (
        bucketed_df.groupBy(group_col, "_band")
        .agg(F.sum("copies").alias("copies"))
        .select(
            group_col,
            "_band",
            (
                F.sum("copies").over(group_window.orderBy("_band")) - F.col("copies")
            ).alias("_before"),
            F.sum("copies").over(group_window).alias("group_size"),
        )
    )
    cumulative_count = F.sum("copies").over(
        Window.partitionBy(group_col, "_band").orderBy(value_col)
    )
    return (
        bucketed_df.withColumn("first_rank", cumulative_count - F.col("copies"))
        .join(bucket_offsets, [group_col, "_band"])
        .withColumn("first_rank", F.col("first_rank") + F.col("_before"))
        .drop("_band", "_before")
    )
