"""Skew-resistant joins that minimize shuffles and the amount of data scanned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.support.scratch import checkpoint_df
from kerbflow.support.spread import get_shuffle_partitions

# Maximum number of rows to broadcast. These are keys or narrow records, under 200 MB in total.
BROADCAST_ROWS_CONF = "spark.kerbflow.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# With this many hot keys excluded from a shuffle, each remaining key has under 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Limits on the blocks used to summarize a batch's keys, and on the ranges used to filter by them.
MAX_KEY_BLOCKS = 10_000
MAX_KEY_RANGES = 32

# The Bloom filter has at most 2**22 64-bit words, which take under 200 MB when broadcast as rows.
BLOOM_WORD_INDEX_BITS = 22


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS))
    )


def _materialize_lookup(lookup_df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint the lookup and return it with whether it is small enough to broadcast.

    Spark cannot estimate the size of an aggregate, and would only learn it after starting to
    shuffle the other side of the join.
    """
    lookup_df = checkpoint_df(lookup_df)
    return lookup_df, lookup_df.count() <= _get_broadcast_limit(lookup_df)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to one side of a join on unique keys if it is within the row limit."""
    lookup_df, can_broadcast = _materialize_lookup(lookup_df)
    return F.broadcast(lookup_df) if can_broadcast else lookup_df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup with one row per join key.

    A small lookup is broadcast in full. Otherwise, hot keys use a broadcast join and the remaining
    keys use a shuffle join.
    """
    lookup_df, can_broadcast = _materialize_lookup(lookup_df)
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), on, how)
    hot_keys = (
        df.groupBy(on).count().orderBy(F.desc("count")).limit(MAX_HOT_KEYS).select(on)
    )
    hot_keys = F.broadcast(checkpoint_df(hot_keys))
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys, on, "left_semi"))
    hot_joined_df = df.join(hot_keys, on, "left_semi").join(hot_lookup_df, on, how)
    return hot_joined_df.unionByName(
        df.join(hot_keys, on, "left_anti").join(lookup_df, on, how)
    )


def compute_salt(df: DataFrame, *columns: str) -> Column:
    """Return a deterministic salt: the hash of ``columns`` modulo the shuffle partition count."""
    return F.pmod(F.xxhash64(*columns), F.lit(get_shuffle_partitions(df))).cast("int")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add group aggregates to each row, like a window function but resistant to skew.

    Groups are partially aggregated before the shuffle. Rows are salted on the ``spread_by``
    columns, and a group's aggregates are replicated once per salt in it. Keys must not be null.
    """
    salted_df = df.withColumn("_salt", compute_salt(df, *spread_by))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated_df = salted_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_set("_salt").alias("_salt")
    )
    replicated_df = aggregated_df.withColumn("_salt", F.explode("_salt"))
    # Force a sort-merge join: highly compressible data can look small enough on disk to broadcast.
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"]).drop("_salt")


def apply_bloom_filter(df: DataFrame, hashes_df: DataFrame, hash_col: str) -> DataFrame:
    """Keep the rows whose 64-bit ``hash_col`` may be in ``hashes_df``, without shuffling ``df``.

    The bitmap has a bounded size, so the false positive rate grows with the number of hashes.
    There are no false negatives.
    """
    word_index = F.shiftrightunsigned(hash_col, 64 - BLOOM_WORD_INDEX_BITS)
    bit_mask = f"shiftleft(1L, int({hash_col} & 63))"
    bloom_filter = hashes_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    candidates = df.withColumn("_word", word_index).join(
        F.broadcast(checkpoint_df(bloom_filter)), "_word"
    )
    return candidates.filter(f"_bits & {bit_mask} != 0").drop("_word", "_bits")


def _compute_key_ranges(
    batch_df: DataFrame, key: str
) -> tuple[list[tuple[int, int]], int]:
    """Return ranges covering the batch's keys, split at the widest gaps, and its non-null count."""
    non_null_df = batch_df.filter(F.isnotnull(key))
    agg_exprs = [F.min(key), F.max(key), F.count(key)]
    for block_bits in range(10, 64, 6):
        blocks = (
            non_null_df.groupBy(F.shiftright(key, block_bits))
            .agg(*agg_exprs)
            .take(MAX_KEY_BLOCKS + 1)
        )
        if len(blocks) <= MAX_KEY_BLOCKS:
            break
    if not blocks:
        return [], 0
    _, min_keys, max_keys, counts = zip(*sorted(blocks))
    indices_by_gap = sorted(
        range(1, len(blocks)), key=lambda i: max_keys[i - 1] - min_keys[i]
    )
    starts = sorted([0, *indices_by_gap[: MAX_KEY_RANGES - 1]])
    ends = [*starts[1:], len(blocks)]
    return [
        (min_keys[start], max_keys[end - 1]) for start, end in zip(starts, ends)
    ], sum(counts)


def _prune_by_key_ranges(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> tuple[DataFrame, bool]:
    """Return the stored rows in the batch's key ranges, and whether its keys can be broadcast.

    IDs increase over time, so the range predicates let Parquet statistics skip most of a large
    table, even if the batch contains a few very old keys.
    """
    key_ranges, key_count = _compute_key_ranges(batch_df, key)
    predicate = " OR ".join(
        f"{key} >= {low}L AND {key} <= {high}L" for low, high in key_ranges
    )
    return stored_df.filter(predicate or "false"), key_count <= _get_broadcast_limit(
        batch_df
    )


def semi_join_stored(stored_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose ``key`` is in ``batch_df``, which is read twice."""
    pruned_df, can_broadcast = _prune_by_key_ranges(stored_df, batch_df, key)
    batch_keys = batch_df.select(key)
    return pruned_df.join(
        F.broadcast(batch_keys) if can_broadcast else batch_keys.distinct(),
        key,
        "left_semi",
    )


def get_existing_keys(stored_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return keys to anti-join with ``batch_df`` to drop rows whose unique ``key`` already exists.

    For a small batch, the matching stored keys are broadcast and neither side is shuffled. For a
    large batch, all stored keys in its key ranges are returned; deduplicate the batch by key before
    the join to avoid skew from hot keys.
    """
    pruned_df, can_broadcast = _prune_by_key_ranges(
        stored_df.select(key), batch_df, key
    )
    if not can_broadcast:
        return pruned_df
    return F.broadcast(
        pruned_df.join(F.broadcast(batch_df.select(key)), key, "left_semi")
    )


def get_new_records(batch_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``batch_df`` by ``key`` and drop keys that already exist in a large table.

    Rows with the same key are assumed to be identical.
    """
    return batch_df.dropDuplicates([key]).join(
        get_existing_keys(stored_df, batch_df, key), key, "left_anti"
    )
