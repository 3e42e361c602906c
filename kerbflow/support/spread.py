"""Repartitioning helpers for CPU-intensive work on small inputs.

Spark sizes partitions by bytes, which underutilizes the cluster when little data needs heavy
computation, such as text parsing or model fitting.
"""

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps

# Use several tasks per core so that a straggler group delays few other groups.
TASKS_PER_CORE = 8


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are not shuffled."""
    return (
        df.repartition(_get_default_parallelism(df))
        if df.rdd.getNumPartitions() < _get_default_parallelism(df)
        else df
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into one partition per core, regardless of data size."""
    return df.repartition(_get_default_parallelism(df), *keys)


def repartition_by_key_ranges(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` with an explicit partition count, which AQE will not coalesce.

    With few groups, range partitioning balances load better than hash partitioning, which often
    assigns two groups to the same partition.
    """
    return df.repartitionByRange(TASKS_PER_CORE * _get_default_parallelism(df), *keys)


def group_by_key_ranges(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` after repartitioning with :func:`repartition_by_key_ranges`."""
    return repartition_by_key_ranges(df, *keys).groupBy(*keys)


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, *keys: str
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``, using one partition per core."""
    left, right = (
        repartition_by_keys(df, *keys).groupBy(*keys) for df in (left, right)
    )
    return left.cogroup(right)
