"""Tests for the context mixing model's probabilities and training, and for the unigram baseline."""

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbflow.llm import lm_scoring, polls
from kerbflow.llm.context_mixing import (
    ContextConfig,
    MixingModel,
    OnlineLearner,
    encode_bit_states,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_texts,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

SMALL_CONTEXTS = ContextConfig(table_bits=16)


def generate_texts(seed: int, count: int, lang: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [generate_text(rng, 100, lang) for _ in range(count)]


def bits_per_byte(model: MixingModel, texts: list[str]) -> float:
    return model.total_bits(SMALL_CONTEXTS, pa.array(texts)).sum() / len(
        "".join(texts).encode()
    )


@pytest.fixture(scope="module")
def model() -> MixingModel:
    learner = OnlineLearner(SMALL_CONTEXTS)
    learner.read(pa.array(generate_texts(1, 300)))
    return learner.model


def test_next_byte_probabilities_sum_to_one(model):
    events, _ = SMALL_CONTEXTS.events(pa.array(["skjorvi"]))
    bits = SMALL_CONTEXTS.bits(
        events[-1] << 8 >> 8 | np.arange(256, dtype=np.uint64) << 56
    )
    bit_probs = 1 / (1 + np.exp(model.predict(bits).refined * (1 - 2 * bits.values)))
    byte_probs = bit_probs.reshape(256, 8).prod(axis=1)
    assert byte_probs.sum() == pytest.approx(1, abs=1e-5) and byte_probs[ord("k")] > 0.9


def test_mixing_and_refinement_each_reduce_held_out_loss(model):
    untrained = MixingModel.untrained(SMALL_CONTEXTS)
    held_out = generate_texts(2, 50)
    with_counts = untrained._replace(counts=model.counts)
    with_weights = with_counts._replace(weights=model.weights)
    losses = [
        bits_per_byte(variant, held_out)
        for variant in (untrained, with_counts, with_weights, model)
    ]
    assert losses[0] > 8 and losses[1] > losses[2] > losses[3] and losses[3] < 1.3
    assert bits_per_byte(model, generate_texts(2, 50, "south")) > 4


def test_total_bits_is_independent_of_other_texts_in_batch(model):
    texts = ["skjor", "", "a", None, "vik ald"]
    expected = [
        model.total_bits(SMALL_CONTEXTS, pa.array([text], pa.string()))[0]
        for text in texts
    ]
    assert model.total_bits(SMALL_CONTEXTS, pa.array(texts)).tolist() == pytest.approx(
        expected
    )


def test_merged_learner_counts_match_single_learner(spark, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FAN_IN", 2)
    docs_df = make_texts_df(spark, list(enumerate(generate_texts(1, 300))))
    merged_model = lm_scoring.fit_mixing_model(
        docs_df, SMALL_CONTEXTS, block_bytes=100_000
    )
    assert (merged_model.counts == model.counts).all()
    assert bits_per_byte(merged_model, generate_texts(2, 50)) < 1.3


def test_unigram_baseline_matches_brute_force(spark):
    rows = [
        *make_edge_case_texts(),
        (20, "ONE One É é"),
        *enumerate(generate_texts(3, 20, "south"), 100),
    ]
    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id and doc_id % 3
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (doc_id, len(tokens), sum(t in counts for t in tokens), total)
        + (sum(log10((counts[t] + 0.5) / smoothed_total) for t in tokens),)
        for doc_id, tokens in tokenized
    ]
    docs_df = with_conflicting_columns(make_texts_df(spark, rows))
    actual = lm_scoring.score_documents(
        docs_df, F.expr("doc_id % 3 != 0"), SMALL_CONTEXTS, 50_000
    ).collect()
    columns = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    assert_same_rows([[row[name] for name in columns] for row in actual], expected)
    assert all(-np.inf < row.score < 0 < row.bits_per_byte for row in actual)


def get_bit_contexts(text: str | None) -> list[tuple]:
    """Return (context, bit) pairs for each bit of a text and its end marker.

    The context is the previous four bytes plus the preceding bits of the current byte.
    """
    data = b"\xff" * 4 + (text or "").encode() + b"\xff"
    return [
        ((data[pos - 4 : pos], f"{data[pos]:08b}"[:bit]), f"{data[pos]:08b}"[bit])
        for pos in range(4, len(data))
        for bit in range(8)
    ]


@pytest.mark.parametrize("fan_in", [polls.FAN_IN, 5])
def test_highest_order_context_uses_exact_training_counts(spark, monkeypatch, fan_in):
    monkeypatch.setattr(polls, "FAN_IN", fan_in)
    rows = [row for row in make_edge_case_texts() if row[0] not in (6, 7)] + [
        *enumerate(generate_texts(4, 30), 100)
    ]
    train_texts = [text for doc_id, text in rows if doc_id and doc_id % 3]
    counts = Counter(
        context_bit for text in train_texts for context_bit in get_bit_contexts(text)
    )
    docs_df = make_texts_df(spark, rows)
    is_training = F.expr("doc_id % 3 != 0")
    learner_bytes = 4000 * lm_scoring.BLOCKS_PER_LEARNER
    mixer = lm_scoring.fit_mixing_model(
        docs_df.filter(is_training), SMALL_CONTEXTS, learner_bytes
    )

    def expected_total_bits(text: str | None) -> float:
        bit_counts = np.array(
            [
                [counts[context, bit] for context, _ in get_bit_contexts(text)]
                for bit in "01"
            ]
        )
        events, _ = SMALL_CONTEXTS.events(pa.array([text], pa.string()))
        return float(
            mixer.costs(
                SMALL_CONTEXTS, events, encode_bit_states(*bit_counts).reshape(-1, 8)
            ).sum()
        )

    result_df = lm_scoring.score_documents(
        docs_df, is_training, SMALL_CONTEXTS, 4000
    ).select("doc_id", "total_bits")
    assert_same_rows(
        result_df.collect(),
        [(doc_id, expected_total_bits(text)) for doc_id, text in rows],
    )


def test_scoring_outperforms_fixed_size_model_when_hash_tables_saturate(spark):
    tiny_config = ContextConfig(table_bits=8)
    held_out = generate_texts(2, 50)
    docs_df = make_texts_df(spark, list(enumerate(generate_texts(1, 300) + held_out)))
    is_training = F.col("doc_id") < 300
    fixed_size_model = lm_scoring.fit_mixing_model(
        docs_df.filter(is_training), tiny_config, 2**20
    )
    scored_df = lm_scoring.score_documents(docs_df, is_training, tiny_config).filter(
        ~is_training
    )
    (held_out_bits,) = scored_df.agg(F.sum("total_bits")).first()
    assert (
        held_out_bits
        < 0.8 * fixed_size_model.total_bits(tiny_config, pa.array(held_out)).sum()
    )


def test_empty_training_set_gives_uniform_bit_probabilities(spark):
    docs_df = make_texts_df(spark, [(1, "a b"), (2, None)])
    result_df = lm_scoring.score_documents(docs_df, F.lit(False), SMALL_CONTEXTS)
    metrics_df = result_df.select(
        "doc_id", "n_tokens", "n_known", "base_score", "total_bits", "score"
    )
    expected = [
        (1, 3, 0, 0.0, 32.0, -32 * log10(2)),
        (2, 1, 0, 0.0, 8.0, -8 * log10(2)),
    ]
    assert_same_rows(metrics_df.collect(), expected)
