"""Tests for multi-level tree aggregation against brute-force counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import polls
from kerbflow.llm.arrays import hash_words_128
from kerbflow.llm.blocks import Blocks, Tally, merge_block_counts, get_doc_sort_keys
from tests.compare import assert_same_rows
from tests.llm.corpora import make_texts_df

# Weight per occurrence, chosen so that per-block counts fit in 32 bits but their sums do not.
WEIGHT = 2**27


@pytest.mark.parametrize("fan_in", [3, 9, polls.FAN_IN])
def test_merged_block_counts_are_independent_of_tree_depth(spark, monkeypatch, fan_in):
    monkeypatch.setattr(polls, "FAN_IN", fan_in)
    texts = [("common", f"pair{n // 6}", f"lone{n}")[n % 3] for n in range(600)]
    blocks = Blocks.of(make_texts_df(spark, list(enumerate(texts))), 1000)
    assert 9 < blocks.count <= 27

    def count_block(block: pa.Table) -> Tally:
        local_counts = Tally(
            hash_words_128(block["text"].to_pylist()), get_doc_sort_keys(block)
        )
        local_counts.count *= WEIGHT
        return local_counts

    def get_doc_stats(block: pa.Table, responses: pa.Table) -> pa.Table:
        merged = count_block(block).updated(responses)
        stats = [
            stat[merged.slot_of]
            for stat in (merged.first_doc, merged.count, merged.shared)
        ]
        return pa.table(
            [block["doc_id"], *stats], ["doc_id", "first", "uses", "shared"]
        )

    schema = "doc_id long, first long, uses long, shared boolean"
    result_df = blocks.apply(
        get_doc_stats, schema, merge_block_counts(blocks, count_block, 2)
    )
    counts = Counter(texts)
    expected = [
        (n, texts.index(t), counts[t] * WEIGHT, counts[t] > 1)
        for n, t in enumerate(texts)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_senders_per_owner_for_hot_key_are_bounded_by_fan_in():
    record_dtype = np.dtype([("key", "<u8", (2,))])
    query = polls.AggregationQuery(record_dtype, [], record_dtype, list, 1)
    key = hash_words_128([b"everywhere"])
    senders = range(1000)
    for level in (1, 2, 3):
        poll = polls.Poll(query, 1000, 10, level)
        senders = Counter(
            poll.requests(sender, [key])["owner"][0].as_py() for sender in senders
        )
        assert set(senders.values()) == {10}
    assert len(senders) == 1
