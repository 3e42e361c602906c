"""Validation and deduplication of support desk corrections, each a full replacement ride record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.limits import (
    RECORD_RULES,
    has_violation_sql,
    violations_array_sql,
)
from kerbflow.support.ranking import deduplicate_by_key


def split_valid_invalid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed ride records into valid rows and invalid rows with a ``faults`` column."""
    is_invalid = F.expr(has_violation_sql(RECORD_RULES))
    violations = F.expr(violations_array_sql(RECORD_RULES))
    return records.filter(~is_invalid), records.filter(is_invalid).withColumn(
        "faults", violations
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each ride's latest update by ``updated_ts``, then ``update_id``; nulls are oldest."""
    latest_first = [F.desc_nulls_last("updated_ts"), F.desc_nulls_last("update_id")]
    return deduplicate_by_key(updates, "ride_id", latest_first)


def filter_newer_updates(updates: DataFrame, accepted: DataFrame) -> DataFrame:
    """Keep only updates that are newer than every accepted update for the same ride."""
    version = F.struct("updated_ts", "update_id")
    latest_versions = accepted.groupBy("ride_id").agg(F.max(version).alias("latest"))
    is_newer = F.col("latest").isNull() | (version > F.col("latest"))
    return (
        updates.join(latest_versions, "ride_id", "left").filter(is_newer).drop("latest")
    )
