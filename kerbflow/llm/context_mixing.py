"""A bitwise language model trained online with logistic context mixing (Mahoney, 2005).

Each bit is predicted once per context order, from the zero and one counts in the slot that the
preceding bytes and bits hash to. A mixer computes a weighted sum of the predicted log odds. A gate
selects its weights from the bit position and the confidence levels of the longest contexts. An
adaptive probability map (APM) then refines the mixed odds, given the preceding bits of the byte.

All operations are vectorized over events, where an event is a byte plus its preceding bytes. Identical
events have the same cost, so each is evaluated once per chunk of text and weighted by its frequency.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbflow.llm.arrays import (
    flatten_to_bytes,
    runs,
    mix64,
    segment_sums,
    sort_and_count,
)

# This byte never occurs in UTF-8. It terminates each text and pads the context before its start.
BOUNDARY_BYTE = 0xFF
# The gate buckets a context by observation count: unseen, or seen at least this many times.
CONFIDENCE_THRESHOLDS = (1, 4, 32)
NUM_CONFIDENCE_LEVELS = len(CONFIDENCE_THRESHOLDS) + 1
NUM_MIXER_CONTEXTS = 8 * NUM_CONFIDENCE_LEVELS**2
# The APM has a knot at every integer log odds value up to this magnitude.
LOG_ODDS_LIMIT = 12
NUM_APM_KNOTS = 2 * LOG_ODDS_LIMIT + 2
PRIOR_COUNT = 0.3
MIXER_LEARNING_RATE = 0.05
APM_LEARNING_RATE = 0.02
EVENTS_PER_BATCH = 1024
# Counts are updated after each chunk of text. The chunk size doubles between these bounds.
INITIAL_CHUNK_BYTES = 2**10
MAX_CHUNK_BYTES = 2**21
# Quantized log odds that a bit state can encode, spaced most densely where errors cost the most.
STATE_LOG_ODDS = (
    LOG_ODDS_LIMIT * np.linspace(-1, 1, 63) * np.abs(np.linspace(-1, 1, 63))
)
# Per-byte lookup tables: its bits (most significant first), and each bit's prefix with a leading 1.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1).astype(np.int8)
BIT_PREFIXES = np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + PRIOR_COUNT) / (zeros + PRIOR_COUNT))


def _confidence_level(counts: np.ndarray) -> np.ndarray:
    return sum(
        (counts >= threshold).view(np.uint8) for threshold in CONFIDENCE_THRESHOLDS
    )


def encode_bit_states(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Pack each pair of counts into a one-byte state for the mixer: quantized log odds and confidence."""
    bin_edges = (STATE_LOG_ODDS[1:] + STATE_LOG_ODDS[:-1]) / 2
    nearest = np.searchsorted(bin_edges, _log_odds(zeros, ones)).astype(np.uint8)
    return nearest * NUM_CONFIDENCE_LEVELS + _confidence_level(zeros + ones)


@dataclass(frozen=True)
class ContextConfig:
    """The predictors' context ``orders`` (in bytes, ascending) and the size of each one's hash table."""

    orders: tuple[int, ...] = (1, 2, 3, 4)
    table_bits: int = 20

    def __post_init__(self) -> None:
        if (
            len(self.orders) < 2
            or max(self.orders) > 7
            or not 8 <= self.table_bits <= 22
        ):
            raise ValueError(
                "two or more orders of up to 7 bytes, and 8 to 22 bits, are supported"
            )

    @property
    def slots(self) -> int:
        """The total number of slots across all tables."""
        return len(self.orders) << self.table_bits

    def events(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one event per byte and per end-of-text marker, and each text's offset among them.

        An event is a uint64 with the current byte in the top 8 bits and the preceding bytes below it.
        """
        data, offsets = flatten_to_bytes(texts)
        padded = np.insert(
            data, np.append(np.zeros(6, np.int64), offsets), BOUNDARY_BYTE
        )
        offsets = offsets + np.arange(len(offsets))
        context_mask = 2**64 - 2 ** (56 - 8 * max(self.orders))
        events = np.ndarray(offsets[-1], "<u8", padded, strides=(1,)) & context_mask
        # Mask each text's first events so that context from the previous text does not leak in.
        for position in range(max(self.orders)):
            event_indices = offsets[:-1][np.diff(offsets) > position] + position
            events[event_indices] |= context_mask & 2 ** (56 - 8 * position) - 1
        return events, offsets

    def bits(self, events: np.ndarray, only_table: int | None = None) -> "Bits":
        """Expand each event into its eight bits and their table slots, most significant bit first."""
        tables = range(len(self.orders)) if only_table is None else [only_table]
        current_bytes = (events >> 56).view(np.int64)
        values, prefixes = (
            table.take(current_bytes, axis=0).ravel()
            for table in (BYTE_BITS, BIT_PREFIXES)
        )
        slots = np.empty((len(tables), len(prefixes)), np.int64)
        for row, table in enumerate(tables):
            context_bytes = events << 8 >> 8 >> (56 - 8 * self.orders[table])
            context_hash = mix64(context_bytes) >> (64 - self.table_bits)
            base_slots = context_hash.view(np.int64) | table << self.table_bits
            np.bitwise_xor(base_slots.repeat(8), prefixes, out=slots[row])
        return Bits(values, prefixes, slots)


class Bits(NamedTuple):
    """Each bit's value, its prefix within the byte (with a leading 1), and its slot in each table."""

    values: np.ndarray
    so_far: np.ndarray
    slots: np.ndarray


class Prediction(NamedTuple):
    """Each bit's log odds of being 1, before and after APM refinement, with intermediate values."""

    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    toward_next_knot: np.ndarray
    refined: np.ndarray


class MixingModel(NamedTuple):
    """Zero and one counts by slot, mixer weights by input and gate, and APM corrections by knot."""

    counts: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls, config: ContextConfig) -> "MixingModel":
        """Create a model that predicts a probability of 0.5 for every bit."""
        num_inputs = len(config.orders)
        weights = np.full((num_inputs, NUM_MIXER_CONTEXTS), 1 / num_inputs, np.float32)
        counts = np.zeros((config.slots, 2), np.float32)
        return cls(counts, weights, np.zeros(256 * NUM_APM_KNOTS, np.float32))

    def predict(self, bits: Bits, states: np.ndarray | None = None) -> Prediction:
        """Predict, mix and refine each bit's log odds. ``states`` overrides the longest context's table."""
        zeros, ones = self.counts.take(bits.slots, axis=0).transpose(2, 0, 1)
        inputs = _log_odds(zeros, ones)
        short_confidence, long_confidence = _confidence_level(zeros[-2:] + ones[-2:])
        if states is not None:
            inputs[-1], long_confidence = (
                STATE_LOG_ODDS[states // NUM_CONFIDENCE_LEVELS],
                states % NUM_CONFIDENCE_LEVELS,
            )
        gates = (np.arange(len(long_confidence)) & 7) + 8 * (
            short_confidence * NUM_CONFIDENCE_LEVELS + long_confidence
        )
        mixed = (self.weights.take(gates, axis=1) * inputs).sum(axis=0)
        mixed = mixed.clip(-LOG_ODDS_LIMIT, LOG_ODDS_LIMIT)
        floored = np.floor(mixed)
        knots = bits.so_far * NUM_APM_KNOTS + floored.astype(np.int64) + LOG_ODDS_LIMIT
        lower = self.corrections.take(knots)
        upper = self.corrections.take(knots + 1)
        refined = mixed + lower + (mixed - floored) * (upper - lower)
        return Prediction(inputs, gates, mixed, knots, mixed - floored, refined)

    def costs(
        self,
        config: ContextConfig,
        events: np.ndarray,
        states: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each event's coding cost in bits. If given, ``states`` has a row of eight per event."""
        costs = np.empty(len(events))
        for start in range(0, len(events), EVENTS_PER_BATCH):
            batch = slice(start, start + EVENTS_PER_BATCH)
            bits = config.bits(events[batch])
            prediction = self.predict(
                bits, None if states is None else states[batch].ravel()
            )
            error_log_odds = prediction.refined * (1 - 2 * bits.values)
            costs[batch] = (
                np.log2(1 + np.exp(error_log_odds)).reshape(-1, 8).sum(axis=1)
            )
        return costs

    def total_bits(self, config: ContextConfig, texts: pa.Array) -> np.ndarray:
        """Return each text's coding cost in bits, including its end marker, using the model's own tables."""
        events, offsets = config.events(texts)
        encoded = pa.array(events).dictionary_encode()
        costs = self.costs(config, encoded.dictionary.to_numpy())
        return segment_sums(costs[encoded.indices.to_numpy()], offsets)


class OnlineLearner:
    """Trains a model on a stream of texts, predicting each chunk before adding it to the counts.

    The mixer and APM are trained by gradient descent on the coding cost, with AdaGrad learning rates.
    """

    def __init__(self, config: ContextConfig):
        self.contexts = config
        self.model = MixingModel.untrained(config)
        self.weight_squares = np.ones_like(self.model.weights)
        self.correction_squares = np.ones_like(self.model.corrections)
        self.bytes_read = 0

    def read(self, texts: pa.Array) -> None:
        """Update the model with a batch of texts."""
        events, _ = self.contexts.events(texts)
        while len(events):
            chunk_size = min(max(self.bytes_read, INITIAL_CHUNK_BYTES), MAX_CHUNK_BYTES)
            self._learn_stretch(events[:chunk_size])
            self.bytes_read += len(events[:chunk_size])
            events = events[chunk_size:]

    def _learn_stretch(self, events: np.ndarray) -> None:
        distinct, frequencies = sort_and_count(events)
        frequencies = frequencies.astype(np.float32)
        # Use strided batches so that each gets a representative mix of frequent and rare events.
        num_batches = -(-len(distinct) // EVENTS_PER_BATCH)
        for start in range(num_batches):
            batch = slice(start, None, num_batches)
            self._adapt(
                self.contexts.bits(distinct[batch]), frequencies[batch].repeat(8)
            )
        self._count(distinct, frequencies)

    def _adapt(self, bits: Bits, frequencies: np.ndarray) -> None:
        def compute_weighted_errors(log_odds: np.ndarray) -> np.ndarray:
            return frequencies * (bits.values - 1 / (1 + np.exp(-log_odds)))

        model = self.model
        prediction = self.model.predict(bits)
        gradient_terms = compute_weighted_errors(prediction.mixed) * prediction.inputs
        gradient = np.stack(
            [
                np.bincount(prediction.gates, terms, NUM_MIXER_CONTEXTS)
                for terms in gradient_terms
            ]
        )
        self.weight_squares += gradient**2
        model.weights[:] += (
            MIXER_LEARNING_RATE * gradient / np.sqrt(self.weight_squares)
        )

        errors = compute_weighted_errors(prediction.refined)
        num_knots = len(model.corrections)
        gradient = np.bincount(
            prediction.knots, errors * (1 - prediction.toward_next_knot), num_knots
        )
        gradient += np.bincount(
            prediction.knots + 1, errors * prediction.toward_next_knot, num_knots
        )
        self.correction_squares += gradient**2
        model.corrections[:] += (
            APM_LEARNING_RATE * gradient / np.sqrt(self.correction_squares)
        )

    def _count(self, events: np.ndarray, frequencies: np.ndarray) -> None:
        """Add sorted events to the counts. Events equal at a table's order are adjacent and get merged."""
        counts = self.model.counts.reshape(-1)
        for table, order in enumerate(self.contexts.orders):
            starts, _ = runs(events >> (56 - 8 * order))
            merged_frequencies = np.add.reduceat(frequencies, starts)
            for batch_start in range(0, len(starts), EVENTS_PER_BATCH):
                batch = slice(batch_start, batch_start + EVENTS_PER_BATCH)
                bits = self.contexts.bits(events[starts[batch]], table)
                np.add.at(
                    counts,
                    2 * bits.slots[0] + bits.values,
                    merged_frequencies[batch].repeat(8),
                )
