"""Tests that data mixes meet their targets, interleave fairly and are independent of partitioning."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from kerbflow.llm.mixing import plan_mix
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_texts,
    with_conflicting_columns,
)


def make_sized_corpus(spark, words_by_source: dict):
    """Build a corpus with the given word count per source, in documents of one to nine words."""
    rng, rows = random.Random(1), []
    for source, remaining in words_by_source.items():
        while remaining:
            size = min(rng.randint(1, 9), remaining)
            rows.append((len(rows), "word\n" * size, "north", source))
            remaining -= size
    return with_conflicting_columns(make_documents_df(spark, rows))


def test_excess_is_redistributed_until_no_source_exceeds_three_epochs(spark):
    # In code point order, the weights are B 5, a 2, é 1, null 5. The first redistribution caps "a".
    mix = plan_mix(
        make_sized_corpus(spark, {"a": 600, "B": 100, None: 3300, "é": 6000}), (5, 2, 1)
    )
    targets = {"B": 300, "a": 1800, "é": 7900 / 6, None: 7900 * 5 / 6}
    rows = mix.report().collect()
    sampled_words = Counter()
    for row in rows:
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in range(0, 3 * row.size + 1, row.size)
        sampled_words[row.source] += row.taken
    assert (
        sampled_words == pytest.approx(targets, abs=18)
        and 9991 < sampled_words.total() <= 10_000
    )
    assert {row.taken // row.size for row in rows if row.source is None} == {1, 2}


def test_schedule_is_deterministic_and_fair_at_every_prefix(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    weights = {"a": 3, None: 1}
    docs_df = make_sized_corpus(spark, {"a": 1500, None: 2000, "unwanted": 500})
    columns = "key.doc_id", "key.source", "size", "finish", "mixed_words"

    def collect_schedule(df, seed: int = 0) -> list:
        rows = (
            plan_mix(df, weights, 0.75, seed=seed).schedule.select(*columns).collect()
        )
        return sorted(rows, key=lambda row: row.mixed_words)

    schedule = collect_schedule(docs_df)
    cumulative_words = Counter()
    assert [row.mixed_words for row in schedule] == list(
        accumulate(row.size for row in schedule)
    )
    for row in schedule:
        cumulative_words[row.source] += row.size
        assert row.finish == cumulative_words[row.source] / weights[row.source]
        assert abs(cumulative_words["a"] / 3 - cumulative_words[None]) <= 9
    assert collect_schedule(docs_df, seed=1) != schedule
    setting("spark.sql.shuffle.partitions", 3)
    assert collect_schedule(docs_df.repartition(5)) == schedule


def test_edge_case_rows_are_reported_once_and_repeated_as_reported(spark):
    rows = [(*row, None, "ab"[i % 2]) for i, row in enumerate(make_edge_case_texts())]
    rows += [(30, None, None, "wordless"), *[(31, "twice over", None, "c")] * 2]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    mix = plan_mix(docs_df, (5, 2, 1))
    report = mix.report().collect()
    mixed_df = mix.apply(docs_df)
    sizes = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert_same_rows([(row.doc_id, row.size) for row in report], sizes)
    assert {row.target for row in report if row.source == "wordless"} == {0}
    repeat_counts = Counter(
        row.doc_id for row in report if row.size for _ in range(row.taken // row.size)
    )
    assert mixed_df.dtypes == docs_df.dtypes and repeat_counts[31] == 6
    assert Counter(row.doc_id for row in mixed_df.collect()) == repeat_counts
