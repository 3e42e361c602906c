"""Tests for word- and byte-level substring deduplication against brute-force references."""

import random
import re
from collections.abc import Callable, Sequence

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import polls, suffix_dedup
from kerbflow.llm.arrays import lengths_to_offsets
from kerbflow.llm.blocks import Tally
from kerbflow.llm.run_index import Pieces, RunIndex
from kerbflow.llm.substring_dedup import (
    build_difference_cover,
    remove_repeated_word_runs,
)
from kerbflow.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    id_order,
    make_edge_case_texts,
    make_overlapping_texts,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def mark_repeats(
    rows: list[tuple], tokenize: Callable[[bytes], Sequence], window: int
) -> list[tuple]:
    """Return (doc_id, words or bytes, mask) per row, flagging windows seen in an earlier document."""
    tokenized = [(doc_id, tokenize((text or "").encode())) for doc_id, text in rows]
    first_seen, result = {}, []
    for doc_id, tokens in sorted(tokenized, key=lambda row: id_order(row[0])):
        mask = bytearray(len(tokens))
        for start in range(len(tokens) - window + 1):
            first_doc = first_seen.setdefault(
                tokens[start : start + window], id_order(doc_id)
            )
            if first_doc < id_order(doc_id):
                mask[start : start + window] = b"\1" * window
        result.append((doc_id, tokens, mask))
    return result


def expected_word_dedup(rows: list[tuple], window: int) -> list[tuple]:
    return [
        (
            doc_id,
            len(words),
            sum(mask),
            b" ".join(
                word for word, removed in zip(words, mask) if not removed
            ).decode(),
        )
        for doc_id, words, mask in mark_repeats(
            rows, lambda text: tuple(text.split()), window
        )
    ]


def expected_byte_dedup(rows: list[tuple], length: int) -> list[tuple]:
    return [
        (
            doc_id,
            len(data),
            sum(mask),
            [match.span() for match in re.finditer(b"\1+", mask)],
            bytes(byte for byte, removed in zip(data, mask) if not removed),
        )
        for doc_id, data, mask in mark_repeats(rows, bytes, length)
    ]


def collect_byte_results(df) -> list[tuple]:
    return [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in df.collect()
    ]


@pytest.mark.parametrize("period", [1, 2, 7, 25, 64])
def test_difference_cover_is_complete_and_small(period):
    cover = build_difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1.5 * period**0.5 + 1


def test_removes_13_word_repeats_but_not_12_at_every_alignment(spark):
    rows, expected = [], {}
    for case, (first_offset, second_offset, extra_words) in enumerate(
        np.ndindex(7, 7, 2)
    ):
        shared_words = [f"case{case}word{i}" for i in range(12 + extra_words)]
        rows.append((2 * case, " ".join([f"a{case}"] * first_offset + shared_words)))
        rows.append(
            (
                2 * case + 1,
                " ".join([f"b{case}"] * second_offset + shared_words + ["end"]),
            )
        )
        expected |= {2 * case: 0, 2 * case + 1: 13 * extra_words}
    result_df = remove_repeated_word_runs(make_texts_df(spark, rows), block_bytes=3000)
    assert dict(result_df.select("doc_id", "n_removed").collect()) == expected


@pytest.mark.parametrize("window", [1, 4, 13])
def test_word_dedup_matches_brute_force(spark, window):
    rows = make_overlapping_texts(window) + make_edge_case_texts()
    docs_df = with_conflicting_columns(make_texts_df(spark, rows))
    result_df = remove_repeated_word_runs(docs_df, window, block_bytes=20_000)
    assert_same_rows(result_df.collect(), expected_word_dedup(rows, window))


def test_finds_repeats_across_block_groups(spark, monkeypatch):
    monkeypatch.setattr(polls, "FAN_IN", 6)
    rows = make_overlapping_texts(99)
    docs_df = make_texts_df(spark, rows)
    block_bytes = sum(len(text) for _, text in rows) // 20
    word_dedup_df = remove_repeated_word_runs(docs_df, 13, block_bytes)
    assert_same_rows(word_dedup_df.collect(), expected_word_dedup(rows, 13))
    byte_dedup_df = remove_repeated_bytes(docs_df, 50, block_bytes, family_copies=5)
    assert_same_rows(collect_byte_results(byte_dedup_df), expected_byte_dedup(rows, 50))


def test_removes_50_byte_repeats_but_not_49_and_respects_document_boundaries(spark):
    passage = generate_text(random.Random(1), 40).encode("ascii", "ignore").decode()
    rows = [
        (1, passage[:60]),
        (2, passage[60:120]),
        (3, f"<{passage[5:55]}>"),
        (4, f"[{passage[6:55]}]"),
        (5, passage[30:90]),
    ]
    actual = collect_byte_results(remove_repeated_bytes(make_texts_df(spark, rows)))
    spans = {row[0]: row[3] for row in actual}
    assert spans == {1: [], 2: [], 3: [(1, 51)], 4: [], 5: []}


@pytest.mark.parametrize(
    "length, family_copies", [(50, 512), (50, 3), (8, 20), (21, 10**6)]
)
def test_byte_dedup_matches_brute_force(spark, length, family_copies):
    rows = make_overlapping_texts(length + family_copies) + make_edge_case_texts()
    docs_df = with_conflicting_columns(make_texts_df(spark, rows))
    result_df = remove_repeated_bytes(docs_df, length, 20_000, family_copies)
    assert_same_rows(collect_byte_results(result_df), expected_byte_dedup(rows, length))


def test_handles_documents_larger_than_index_size(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "INDEX_BYTES", 3000)
    rng = random.Random(3)
    paragraphs = [generate_text(rng, 30) for _ in range(60)]
    rows = [(doc_id, " ".join(rng.sample(paragraphs, 50))) for doc_id in range(4)]
    result_df = remove_repeated_bytes(make_texts_df(spark, rows))
    assert_same_rows(collect_byte_results(result_df), expected_byte_dedup(rows, 50))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, rows):
    docs_df = make_texts_df(spark, rows)
    assert_same_rows(
        remove_repeated_word_runs(docs_df).collect(), expected_word_dedup(rows, 13)
    )
    assert_same_rows(
        collect_byte_results(remove_repeated_bytes(docs_df)),
        expected_byte_dedup(rows, 50),
    )


def test_byte_dedup_matches_brute_force_on_sample_corpus(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    result_df = remove_repeated_bytes(docs_df, block_bytes=200_000)
    assert_same_rows(
        collect_byte_results(result_df), expected_byte_dedup(docs_df.collect(), 50)
    )


@pytest.mark.parametrize("remove", [remove_repeated_word_runs, remove_repeated_bytes])
def test_texts_are_shuffled_once(spark, sample_dir, remove):
    result_df = remove(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def make_pieces(texts: list[tuple[int, str]]) -> tuple[np.ndarray, Pieces]:
    lengths = np.array([len(text) for _, text in texts])
    data = np.frombuffer("".join(text for _, text in texts).encode("latin-1"), np.uint8)
    return data, Pieces(
        lengths_to_offsets(lengths)[:-1],
        lengths,
        np.array([partition for partition, _ in texts]),
    )


PARTITIONED_TEXTS = st.lists(
    st.tuples(st.integers(0, 2), st.text("aab\x00\xff", min_size=1, max_size=40)),
    min_size=1,
).map(sorted)


@settings(deadline=None, max_examples=300, database=None)
@given(PARTITIONED_TEXTS, PARTITIONED_TEXTS, st.integers(1, 12))
def test_matching_statistics_match_brute_force(indexed_texts, query_texts, max_length):
    def longest_match(partition: int, suffix: str) -> int:
        candidates = [
            text
            for text_partition, text in indexed_texts
            if text_partition == partition
        ]
        sizes = range(min(len(suffix), max_length) + 1)
        return max(
            (
                size
                for size in sizes
                if any(suffix[:size] in text for text in candidates)
            ),
            default=0,
        )

    expected = [
        longest_match(partition, text[i:])
        for partition, text in query_texts
        for i in range(len(text))
    ]
    index = RunIndex(*make_pieces(indexed_texts), max_length)
    assert index.matching_statistics(*make_pieces(query_texts)).tolist() == expected


def test_duplicate_texts_add_no_runs_to_index():
    text = generate_text(random.Random(2), 60)
    single_index, duplicated_index = (
        RunIndex(*make_pieces([(0, text)] * copies), 50) for copies in (1, 100)
    )
    assert len(duplicated_index.first_sample) == len(single_index.first_sample)


def test_hashes_sharing_only_first_64_bits_are_counted_separately():
    tally = Tally(
        np.array([[1, 5], [1, 6], [1, 5], [0, 6]], np.uint64), np.array([1, 2, 3, 3])
    )
    assert tally.first_doc[tally.slot_of].tolist() == [1, 2, 1, 3]
    assert tally.shared[tally.slot_of].tolist() == [True, False, True, False]
