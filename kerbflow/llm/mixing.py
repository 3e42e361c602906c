"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue holding its documents once per epoch, reshuffled for each epoch. A document's
virtual finish time is ``cumulative words in its queue / weight of its source``. All queues are
merged by a range sort on that time and truncated at the word budget. Every prefix of the mix thus
has the target proportions, and an exhausted source's share is redistributed to the others by weight.

Texts are read once to count their words; the queues hold only keys and sizes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.corpus import WORD_PATTERN, row_key, text_or_empty
from kerbflow.llm.frames import replicate_rows, with_running_total
from kerbflow.support.ranking import with_row_numbers
from kerbflow.support.scratch import materialize_to_parquet
from kerbflow.support.spread import get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

# Buckets (the ``lane`` column) per shuffle task in each epoch of a queue, each summed independently.
BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. The ``queue`` join key wraps the source in a struct to make joins null-safe."""

    # One row per input row: key, serial, queue, size, lane.
    rows: DataFrame
    # One row per source: queue, source_size, weight, target.
    sources: DataFrame
    # One row per scheduled document copy: key, serial, epoch, finish, mixed_words (running total).
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``size``, ``source_size``, source ``target`` and words ``taken``."""
        copy_counts_df = self.schedule.groupBy("serial").agg(
            F.count("*").alias("copies")
        )
        salted_sources_df = (
            self.rows.select("queue", "lane").distinct().join(self.sources, "queue")
        )
        joined_df = self.rows.join(salted_sources_df, ["queue", "lane"]).join(
            copy_counts_df, "serial", "left"
        )
        words_taken = F.col("size") * F.coalesce("copies", F.lit(0))
        return joined_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            words_taken.alias("taken"),
            "key.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the planned ``docs`` unchanged, each repeated as often as scheduled."""
        copy_counts_df = self.schedule.groupBy("key").agg(F.count("*").alias("copies"))
        return replicate_rows(docs, row_key(_source_column()), copy_counts_df)


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _shuffle_bucket(df: DataFrame, hash_col: Column) -> Column:
    """Bucket a 64-bit hash by its high bits, so that bucket order matches hash order."""
    bucket_bits = (BUCKETS_PER_TASK * get_shuffle_partitions(df)).bit_length()
    return F.shiftright(hash_col, 64 - bucket_bits)


def _assign_source_weights(rows_df: DataFrame, weights: Weights) -> DataFrame:
    sources_df = rows_df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("queue.source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return materialize_to_parquet(
            sources_df.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        )
    weight_array = F.lit([float(weight) for weight in weights])
    ranked_df = with_row_numbers(sources_df, ["queue"], "rank", after=-1)
    return ranked_df.withColumn(
        "weight", weight_array[F.col("rank") % len(weights)]
    ).drop("rank")


def _allocate_budget(sources_df: DataFrame, budget: float, epochs: int) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's capacity."""
    capacity = F.col("source_size") * epochs
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity < F.col("weight") * words_per_weight
        exhausted_words, active_weight = sources_df.agg(
            F.sum(F.when(is_exhausted, capacity).otherwise(0)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        if (
            not active_weight
            or (budget - exhausted_words) / active_weight <= words_per_weight
        ):
            return sources_df.withColumn(
                "target", F.least(capacity, F.col("weight") * words_per_weight)
            )
        words_per_weight = (budget - exhausted_words) / active_weight


def _compute_finish_times(
    rows_df: DataFrame, sources_df: DataFrame, epochs: int, seed: int
) -> DataFrame:
    """Return one row per queued document and epoch, with its virtual ``finish`` time.

    To avoid skew, only a queue's bucket totals are gathered in one task, never all its documents.
    """
    bucket_keys = ["queue", "epoch", "lane"]
    queued_df = (
        rows_df.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
        .withColumn("lane", _shuffle_bucket(rows_df, F.col("draw")))
    )
    queue_running_total = F.sum("words").over(
        Window.partitionBy("queue").orderBy("epoch", "lane")
    )
    buckets_df = (
        queued_df.groupBy(bucket_keys)
        .agg(F.sum("size").alias("words"))
        .withColumn("before", queue_running_total - F.col("words"))
        .join(sources_df.filter("weight > 0").select("queue", "weight"), "queue")
    )
    bucket_running_total = F.sum("size").over(
        Window.partitionBy(bucket_keys).orderBy("draw", "key", "serial")
    )
    finish_time = (F.col("before") + bucket_running_total) / F.col("weight")
    finish_times_df = queued_df.join(buckets_df, bucket_keys).withColumn(
        "finish", finish_time
    )
    return finish_times_df.select("key", "serial", "epoch", "size", "finish")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents with at most ``budget_ratio`` times the word count of ``docs``.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is
    instead assigned cyclically to the sources in code point order. Null is a source and sorts last.
    No document is used more than ``epochs`` times, and documents without words are never used.
    Duplicate rows count as separate documents. Ties in finish time are broken by id, so the same
    rows and seed give the same mix regardless of partitioning.
    """
    if epochs < 1 or not weights:
        raise ValueError("a mix needs weights and at least one epoch")
    rows_df = materialize_to_parquet(
        docs.select(
            row_key(_source_column()).alias("key"),
            F.monotonically_increasing_id().alias("serial"),
            F.struct(F.isnull("source").alias("last"), _source_column()).alias("queue"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources_df = _assign_source_weights(rows_df, weights)
    budget = budget_ratio * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    queued_df = _compute_finish_times(rows_df, sources_df, epochs, seed)
    merged_df = with_running_total(
        queued_df, ["finish", "key", "serial", "epoch"], "size", "mixed_words"
    )
    return MixPlan(
        rows_df.withColumn("lane", _shuffle_bucket(rows_df, F.xxhash64("serial"))),
        _allocate_budget(sources_df, budget, epochs),
        merged_df.filter(F.col("mixed_words") <= budget),
    )
