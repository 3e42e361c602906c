"""Distributed count table for a mixing model's longest context, which grows with the corpus.

Long contexts are so numerous that a fixed-size table soon holds mostly collisions. Here each gets its
own entry, in shards that exist only inside the aggregation tasks of a ``Poll``. Each block sends the
count of each of its events in its training texts, and receives the states of the event's eight bits.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbflow.llm.arrays import lengths_to_offsets, runs, segment_sums, sort_and_count
from kerbflow.llm.context_mixing import ContextConfig, MixingModel, encode_bit_states
from kerbflow.llm.polls import Fields, AggregationQuery, deserialize_records

# Multiplicative (Fibonacci) hashing constant: the odd integer nearest 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _compute_bit_states(keys: np.ndarray, uses: np.ndarray) -> Fields:
    """Compute the state of each event's bits from all events with the same context and bit prefix."""
    keys, states = keys[:, 0], np.empty((len(keys), 8), np.uint8)
    for bit in range(8):
        starts, lengths = runs(keys >> (8 - bit))
        is_one = (keys & (0x80 >> bit)).astype(bool)
        zeros, ones = (
            np.add.reduceat(uses * mask, starts) for mask in (~is_one, is_one)
        )
        states[:, bit] = np.repeat(encode_bit_states(zeros, ones), lengths)
    return [states]


BIT_STATES_QUERY = AggregationQuery(
    request=np.dtype([("key", "<u8", (1,)), ("uses", "<u4")]),
    folds=[np.add],
    reply=np.dtype([("slot", "<u4"), ("states", "u1", (8,))]),
    settle=_compute_bit_states,
    least_holders=1,
)


def _hash_events(events: np.ndarray) -> np.ndarray:
    """Hash the context bijectively and append the byte, so events with the same context sort together."""
    return (events << 8) * HASH_MULTIPLIER | events >> 56


def build_event_request(
    text_batches: Sequence[pa.Array], training_mask: np.ndarray, config: ContextConfig
) -> Fields:
    """Build a block's request for ``BIT_STATES_QUERY``. Only texts in ``training_mask`` add to the counts."""
    keys, uses = [], []
    for texts, batch_mask in zip(
        text_batches,
        np.split(training_mask, lengths_to_offsets([*map(len, text_batches)])[1:]),
    ):
        for is_training in np.unique(batch_mask):
            events, _ = config.events(texts.filter(batch_mask == is_training))
            distinct, counts = sort_and_count(events)
            keys.append(_hash_events(distinct))
            uses.append(counts * is_training)
    distinct, slots = np.unique(np.concatenate(keys), return_inverse=True)
    return [distinct[:, None], np.bincount(slots, np.concatenate(uses))]


def total_bits(
    text_batches: Sequence[pa.Array],
    replies: pa.Table,
    model: MixingModel,
    config: ContextConfig,
) -> np.ndarray:
    """Return each text's coding cost in bits, including its end marker, given the block's replies."""
    encoded_batches, distinct_by_batch = [], []
    for events, offsets in map(config.events, text_batches):
        # Event cardinality is low, so a hash table that starts small stays in the CPU cache.
        codes, distinct = pd.factorize(events, size_hint=1)
        encoded_batches.append(
            (codes.astype(np.int32) + sum(map(len, distinct_by_batch)), offsets)
        )
        distinct_by_batch.append(distinct)
    events = np.concatenate(distinct_by_batch)
    keys, event_slots = np.unique(_hash_events(events), return_inverse=True)
    events_by_slot = np.empty_like(keys)
    events_by_slot[event_slots] = events
    (slots, states), _ = deserialize_records(replies, BIT_STATES_QUERY.reply)
    costs = model.costs(config, events_by_slot, states[np.argsort(slots)])[event_slots]
    return np.concatenate(
        [
            segment_sums(costs.take(batch_codes), offsets)
            for batch_codes, offsets in encoded_batches
        ]
    )
