"""Corpus-wide aggregation and lookup by key, using a sharded table that is never collected.

Each block serializes its distinct keys into one message per key range. The reducer that owns a range
aggregates the records by key and replies to their senders, so the table grows with the corpus while
the size of each shard stays constant.

Blocks form groups of bounded size in an aggregation tree. The reducers of a group forward their
partial aggregates to the parent level and relay its replies back down. As a result, no task receives
more than ``FAN_IN`` records for one key, even if the key occurs in every block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbflow.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    runs,
    group_by_hash,
)
from kerbflow.llm.memory import reuse_freed_memory

FAN_IN = 2**15
# Each reducer receives about this many blocks' worth of records.
BLOCKS_PER_REDUCER = 4

REQUEST_SCHEMA = "owner long, block long, first_slot long, records binary"
REPLY_SCHEMA = "block long, records binary"

# Records in columnar form, with one array per field.
Fields = Sequence[np.ndarray]


def serialize_records(
    fields: Fields, record_dtype: np.dtype, record_counts: np.ndarray
) -> pa.Array:
    """Serialize records into one message per entry of ``record_counts``, in byte-plane order.

    A message holds the first byte of every record, then the second byte, and so on. Most of these
    planes are constant, so shuffle compression all but removes them.
    """
    records = np.empty(len(fields[0]), record_dtype)
    for name, values in zip(record_dtype.names, fields):
        records[name] = values
    offsets = lengths_to_offsets(record_counts) * record_dtype.itemsize
    positions = concat_ranges(offsets[:-1], record_counts)
    plane_size = np.repeat(record_counts, record_counts)
    data = np.empty(offsets[-1], np.uint8)
    for plane in records.view(np.uint8).reshape(-1, record_dtype.itemsize).T:
        data[positions] = plane
        positions += plane_size
    return to_binary_array(data, offsets)


def deserialize_records(
    messages: pa.Table, record_dtype: np.dtype
) -> tuple[Fields, np.ndarray]:
    """Return the records of all messages and the record count of each message."""
    data, offsets = flatten_to_bytes(messages["records"])
    record_counts = np.diff(offsets) // record_dtype.itemsize
    positions = concat_ranges(offsets[:-1], record_counts)
    plane_size = np.repeat(record_counts, record_counts)
    planes = np.empty((record_dtype.itemsize, len(positions)), np.uint8)
    for plane in planes:
        plane[:] = data[positions]
        positions += plane_size
    records = planes.T.ravel().view(record_dtype)
    return [records[name] for name in record_dtype.names], record_counts


@dataclass(frozen=True)
class AggregationQuery:
    """The request schema, aggregate functions and reply schema of a keyed aggregation.

    A ``request`` record is a key of 64-bit words followed by values, which ``folds`` aggregate across
    blocks. Keys with the same first 32 bits go to the same reducer. ``settle`` takes a reducer's
    sorted keys and aggregated values, and returns every ``reply`` field except the first, which is
    the key's index in its request. Keys in fewer than ``least_holders`` blocks (1 or 2) get no reply.
    """

    request: np.dtype
    folds: Sequence[np.ufunc]
    reply: np.dtype
    settle: Callable[..., Fields]
    least_holders: int


class _ReducerShard:
    """One reducer's messages, aggregated to one record per key in ``folded``."""

    def __init__(self, poll: "Poll", messages: pa.Table):
        reuse_freed_memory()
        self.question = poll.question
        self.messages = messages
        (keys, *value_columns), self.sizes = deserialize_records(messages, poll.record)
        order, starts, self.holders = group_by_hash(keys)
        self.slot_of = np.empty_like(order)
        self.slot_of[order] = np.repeat(np.arange(len(starts)), self.holders)
        self.folded = [keys[order[starts]]]
        for agg_func, values in zip(self.question.folds, value_columns):
            self.folded.append(agg_func.reduceat(values[order], starts, dtype=np.int64))

    def replies(self, parent_replies: pa.Table | None = None) -> pa.Table:
        """Build one reply message per sender. Results in ``parent_replies`` override local ones."""
        results = self.question.settle(*self.folded)
        has_reply = self.holders >= self.question.least_holders
        if parent_replies is not None:
            (slots, *parent_results), _ = deserialize_records(
                parent_replies, self.question.reply
            )
            has_reply[slots] = True
            for local_values, parent_values in zip(results, parent_results):
                local_values[slots] = parent_values
        reply_indices = np.flatnonzero(has_reply[self.slot_of])
        slots = concat_ranges(self.messages["first_slot"].to_numpy(), self.sizes)[
            reply_indices
        ]
        fields = [slots, *(result[self.slot_of[reply_indices]] for result in results)]
        sender_ids = np.repeat(self.messages["block"].to_numpy(), self.sizes)[
            reply_indices
        ]
        starts, record_counts = runs(sender_ids)
        records = serialize_records(fields, self.question.reply, record_counts)
        return pa.table({"block": sender_ids[starts], "records": records})


@dataclass(frozen=True)
class Poll:
    """One level of a tree aggregation over ``block_count`` blocks, in groups of ``fan_in ** level``."""

    question: AggregationQuery
    block_count: int
    fan_in: int
    level: int = 1

    @property
    def record(self) -> np.dtype:
        """The request dtype at this level. Aggregated values are widened to int64 to avoid overflow."""
        request_dtype = self.question.request
        key_name, *value_names = request_dtype.names
        widened_dtype = np.dtype(
            [
                (key_name, request_dtype[key_name]),
                *((name, "<i8") for name in value_names),
            ]
        )
        return request_dtype if self.level == 1 else widened_dtype

    def requests(self, sender_id: int, fields: Fields) -> pa.Table:
        """Partition a sender's records into one message per reducer. Keys must be distinct and sorted.

        Reducer ids reuse their group's block ids, so a reducer can act as a sender at the parent level.
        """
        group_size = self.fan_in**self.level
        group_start = sender_id - sender_id % group_size
        num_reducers = ceil(
            min(group_size, self.block_count - group_start) / BLOCKS_PER_REDUCER
        )
        reducer_ids = group_start + (
            (fields[0][:, 0] >> 32) * num_reducers >> 32
        ).astype(np.int64)
        starts, record_counts = runs(reducer_ids)
        return pa.table(
            {
                "owner": reducer_ids[starts],
                "block": np.full(len(starts), sender_id),
                "first_slot": starts,
                "records": serialize_records(fields, self.record, record_counts),
            }
        )

    def replies(self, requests_df: DataFrame) -> DataFrame:
        """Aggregate the requests over the whole corpus and return the reply messages for all senders."""
        shards = requests_df.groupBy("owner")
        if self.fan_in**self.level >= self.block_count:
            return shards.applyInArrow(
                lambda messages: _ReducerShard(self, messages).replies(), REPLY_SCHEMA
            )
        parent = replace(self, level=self.level + 1)

        def forward_to_parent(messages: pa.Table) -> pa.Table:
            return parent.requests(
                messages["owner"][0].as_py(), _ReducerShard(self, messages).folded
            )

        def reply_to_senders(messages: pa.Table, parent_replies: pa.Table) -> pa.Table:
            return _ReducerShard(self, messages).replies(parent_replies)

        parent_replies_df = parent.replies(
            shards.applyInArrow(forward_to_parent, REQUEST_SCHEMA)
        )
        return shards.cogroup(parent_replies_df.groupBy("block")).applyInArrow(
            reply_to_senders, REPLY_SCHEMA
        )
