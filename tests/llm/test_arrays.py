"""Tests for vectorized text operations against per-text reference implementations."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm.arrays import (
    to_bytes_list,
    is_whitespace,
    sort_and_count,
    split_words,
)
from kerbflow.llm.context_mixing import ContextConfig, OnlineLearner

# Synthetic input: whitespace, adjacent ASCII characters and invalid UTF-8 bytes.
BYTES = st.lists(
    st.sampled_from(b"ab \t\n\r\x00\x08\x0e\x1f!\xa0\xff"), max_size=12
).map(bytes)
TEXTS = st.lists(st.none() | BYTES, max_size=8)
NGRAM_ORDERS = st.sampled_from([(0, 1), (1, 2, 3, 4), (2, 7)])
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def split_by_offsets(items: list, offsets: np.ndarray) -> list[list]:
    return [items[start:end] for start, end in pairwise(offsets)]


def test_is_whitespace_matches_only_ascii_whitespace():
    expected = [bytes([byte]).isspace() for byte in range(256)]
    assert is_whitespace(np.arange(256, dtype=np.uint8)).tolist() == expected


@deterministic_settings
@given(TEXTS)
def test_split_words_respects_text_boundaries(texts):
    words, offsets = split_words(pa.array([b"skipped", *texts], pa.binary())[1:])
    assert split_by_offsets(words.to_pylist(), offsets) == [
        (text or b"").split() for text in texts
    ]


@deterministic_settings
@given(st.lists(st.none() | st.text()))
def test_to_bytes_list_encodes_texts_and_maps_nulls_to_empty(texts):
    actual = to_bytes_list(pa.array(["skipped", *texts], pa.string())[1:])
    assert actual == [(text or "").encode() for text in texts]


@deterministic_settings
@given(st.lists(st.integers(0, 5)))
def test_sort_and_count_matches_counter(values):
    value_counts = zip(*sort_and_count(np.array(values, np.uint64)))
    assert list(value_counts) == sorted(Counter(values).items())


@deterministic_settings
@given(TEXTS, NGRAM_ORDERS)
def test_event_contexts_respect_text_boundaries(texts, orders):
    def expected_events(text: bytes | None) -> list[int]:
        padded = b"\xff" * orders[-1] + (text or b"") + b"\xff"
        windows = [
            padded[end - orders[-1] : end + 1] for end in range(orders[-1], len(padded))
        ]
        return [int.from_bytes(window.rjust(8, b"\0"), "little") for window in windows]

    events, offsets = ContextConfig(orders).events(pa.array(texts, pa.binary()))
    assert split_by_offsets(events.tolist(), offsets) == [
        expected_events(text) for text in texts
    ]


@deterministic_settings
@given(TEXTS.filter(len), NGRAM_ORDERS)
def test_learner_counts_each_bit_once_per_table(texts, orders):
    config = ContextConfig(orders, table_bits=9)
    texts = pa.array(texts, pa.binary())
    learner = OnlineLearner(config)
    learner.read(texts)
    bits = config.bits(config.events(texts)[0])
    expected = np.zeros((config.slots, 2))
    for value, slots in zip(bits.values, bits.slots.T):
        expected[slots, value] += 1
    assert (learner.model.counts == expected).all()
