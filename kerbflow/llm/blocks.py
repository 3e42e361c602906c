"""Partition documents into blocks and count hash occurrences across them.

A corpus has about as many substring hashes as words, too many to shuffle as one row each. Instead,
documents are hash-partitioned into blocks of bounded size. Each block sends its distinct hashes once
in an aggregation request (see ``Poll``) and gets replies only for those that also occur in other
blocks. Even the most frequent passage therefore costs one record per block.

All passes over the blocks belong to one query, so Spark shuffles the texts only once. A block's
content and order depend only on the rows, so positions within it remain valid across task retries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import polls
from kerbflow.llm.arrays import group_by_hash
from kerbflow.llm.corpus import doc_id, text_or_empty
from kerbflow.llm.memory import reuse_freed_memory
from kerbflow.llm.polls import Fields, Poll, AggregationQuery, deserialize_records

BLOCK_BYTES = 2**21
# Added to each row's text size so that the number of rows per block is also bounded.
ROW_OVERHEAD_BYTES = 32
# Hashes used only for candidate generation keep 48 bits; collisions add work but don't affect results.
SHORT_HASH_MASK = 0xFFFF_FFFF_FFFF_0000

GLOBAL_COUNT_DTYPE = np.dtype([("slot", "<u4"), ("first_doc", "<i8"), ("count", "<i8")])


@dataclass(frozen=True)
class Blocks:
    """Documents (``doc_id``, binary ``text``) with their assigned ``block`` id."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int, *extra_cols: Column) -> "Blocks":
        """Hash-partition the documents, with ``extra_cols``, into blocks of about ``block_bytes``."""
        rows = docs.select(
            doc_id(), text_or_empty().cast("binary").alias("text"), *extra_cols
        )
        total_bytes = (
            rows.agg(F.sum(F.length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 1
        )
        num_blocks = ceil(total_bytes / block_bytes)
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        return cls(rows.withColumn("block", block_id), num_blocks)

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block, sorted by ``doc_id``, and its rows from each side input."""
        blocks = self.rows.groupBy("block")
        if not side_inputs:
            return blocks.applyInArrow(
                lambda block: _apply_to_sorted_block(func, block), schema
            )
        tags = range(len(side_inputs))

        def apply_with_side_inputs(block: pa.Table, side_rows: pa.Table) -> pa.Table:
            row_tags = side_rows["kind"].to_numpy()
            return _apply_to_sorted_block(
                func, block, *(side_rows.filter(row_tags == tag) for tag in tags)
            )

        tagged_df = side_inputs[0].withColumn("kind", F.lit(0))
        for tag in tags[1:]:
            tagged_df = tagged_df.unionByName(
                side_inputs[tag].withColumn("kind", F.lit(tag))
            )
        return blocks.cogroup(tagged_df.groupBy("block")).applyInArrow(
            apply_with_side_inputs, schema
        )

    def poll(
        self,
        query: AggregationQuery,
        build_request: Callable[..., Fields],
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Return each block's replies as a side input; ``build_request`` is called like ``func`` in ``apply``."""
        poll = Poll(query, self.count, polls.FAN_IN)

        def emit_requests(block: pa.Table, *side_tables: pa.Table) -> pa.Table:
            return poll.requests(
                block["block"][0].as_py(), build_request(block, *side_tables)
            )

        return poll.replies(
            self.apply(emit_requests, polls.REQUEST_SCHEMA, *side_inputs)
        )


def _apply_to_sorted_block(
    func: Callable[..., pa.Table], block: pa.Table, *side_tables: pa.Table
) -> pa.Table:
    reuse_freed_memory()
    return func(
        block.sort_by([("doc_id", "ascending"), ("text", "ascending")]), *side_tables
    )


def get_doc_sort_keys(block: pa.Table) -> np.ndarray:
    """Return the block's document ids, replacing nulls with the maximum long so they sort last."""
    return block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


class Tally:
    """Per-hash statistics for a block, built from one row of 64-bit words and one id per occurrence.

    Occurrences must be sorted by document id. ``slot_of`` maps each to its hash's slot, which holds:
    ``first_seen``, the first occurrence in the block; ``first_doc``, the smallest id with the hash;
    ``count``, the number of occurrences; and ``shared``, whether it occurs under more than one id.
    """

    def __init__(self, hashes: np.ndarray, doc_ids: np.ndarray):
        order, starts, self.count = group_by_hash(hashes)
        self.hashes = hashes[order[starts]]
        self.slot_of = np.empty_like(order)
        self.slot_of[order] = np.repeat(np.arange(len(starts)), self.count)
        self.first_seen = np.minimum.reduceat(order, starts)
        self.first_doc = doc_ids[self.first_seen]
        self.shared = doc_ids[np.maximum.reduceat(order, starts)] != self.first_doc

    def updated(self, replies: pa.Table) -> "Tally":
        """Update the statistics in place to corpus-wide values, using this block's global count replies."""
        (slots, first_doc, count), _ = deserialize_records(replies, GLOBAL_COUNT_DTYPE)
        self.first_doc[slots], self.count[slots] = first_doc, count
        self.shared[slots] = True
        return self


def merge_block_counts(
    blocks: Blocks,
    count_hashes: Callable[..., Tally],
    hash_words: int,
    *side_inputs: DataFrame,
) -> DataFrame:
    """Aggregate hash counts across all blocks, returning a side input for ``Tally.updated``.

    ``count_hashes`` is called like ``func`` in ``Blocks.apply``. Each hash has ``hash_words`` 64-bit words.
    """
    query = AggregationQuery(
        request=np.dtype(
            [("hash", "<u8", (hash_words,)), ("first_doc", "<i8"), ("count", "<u4")]
        ),
        folds=[np.minimum, np.add],
        reply=GLOBAL_COUNT_DTYPE,
        settle=lambda hashes, *aggregates: aggregates,
        least_holders=2,
    )

    def build_request(block: pa.Table, *side_tables: pa.Table) -> Fields:
        local_counts = count_hashes(block, *side_tables)
        return [local_counts.hashes, local_counts.first_doc, local_counts.count]

    return blocks.poll(query, build_request, *side_inputs)
