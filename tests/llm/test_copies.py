"""Tests for exact and near-duplicate detection against brute-force references."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.llm import pivots
from kerbflow.llm.components import find_connected_components
from kerbflow.llm.exact_dedup import drop_exact_copies, group_exact_duplicates
from kerbflow.llm.simhash import drop_near_duplicates, group_near_copies, simhash
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    id_order,
    make_edge_case_texts,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def expected_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    sorted_groups = [sorted(ids, key=id_order) for ids in groups.values()]
    return [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in sorted_groups
        for i, doc_id in enumerate(ids)
    ]


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def close(fingerprints, max_distance: int) -> list[tuple]:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [
        (low, high)
        for low, high in pairs
        if ((low ^ high) % 2**64).bit_count() <= max_distance
    ]


def test_exact_grouping_handles_texts_ending_or_differing_at_radix_digit_boundaries(
    spark,
):
    texts = [
        "x" * size + suffix
        for size in (0, 1, 2, 3, 33, 34, 35, 545, 546)
        for suffix in ("", "é")
    ]
    texts += [
        "a b",
        "a\t\n b",
        " a b",
        "a b ",
        "a\x0b\x0cb",
        "a\xa0b",
        "a\x1cb",
        "A b",
        "a b\x00",
    ]
    rows = list(enumerate(texts * 2, 100)) + make_edge_case_texts()
    docs_df = with_conflicting_columns(make_texts_df(spark, rows))
    result_df = group_exact_duplicates(docs_df, first_digit_bytes=2)
    columns = "doc_id", "keep_id", "group_size", "kept"
    assert_same_rows(
        result_df.filter("rest = 'clash'").select(*columns).collect(),
        expected_duplicate_groups(rows),
    )


def test_exact_dedup_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (5, "a  b"),
        (5, "a  b"),
        (5, "c"),
        (7, "a b"),
        (None, "c"),
        (None, "d"),
        (8, None),
    ]
    docs_df = with_conflicting_columns(make_texts_df(spark, [*rows, (9, "")]))
    deduped_df = drop_exact_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(5, "a  b"), (5, "c"), (None, "d"), (8, None)]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


@pytest.mark.parametrize("operator", [drop_exact_copies, group_near_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_texts_df(spark, [])).collect() == []


def test_simhash_is_consistent_with_spark_xxhash64(spark):
    shingles = ["a b c", "b c É", "c É a", "a b"]
    hash1, hash2, hash3, short_hash = (
        spark.range(1).select(*map(F.xxhash64, map(F.lit, shingles))).first()
    )
    assert (
        simhash(b" \n") == 0
        and simhash(b"A\tB ") == short_hash
        and simhash(b"a B  c") == hash1
    )
    assert simhash("a b c É".encode()) == hash1 & hash2
    assert (
        simhash("a b c É A".encode()) == hash1 & hash2 | hash1 & hash3 | hash2 & hash3
    )
    assert simhash(b"z " * 40_000 + b"a b c " * 10_000) == simhash(b"z z z")


@pytest.mark.parametrize("limit, cell_rows", [(2, 1024), (2, 60), (3, 200)])
def test_finds_all_similar_pairs_in_skewed_cells(spark, limit, cell_rows):
    rng = random.Random(limit)
    centres = [rng.getrandbits(64) for _ in range(100)] + [0, 2**64 - 1] * 50
    perturbed = [
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(900)
    ]
    values = sorted({value - 2**63 for value in perturbed})
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    assert_same_rows(
        pivots.find_similar_pairs(fingerprints_df, limit, cell_rows).collect(),
        close(values, limit),
    )


def test_pivot_distances_alone_prune_unrelated_fingerprints():
    distances = pivots.compute_pivot_distances(
        np.random.default_rng(1).integers(-(2**63), 2**63, 300)
    )
    assert (np.abs(distances[:, None] - distances).max(axis=2) <= 2).sum() == len(
        distances
    )


def test_finds_connected_components_spanning_multiple_tasks(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(150)] + [
        (-1, -leaf) for leaf in range(2, 150)
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(100)]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges), links_per_task=100
        ).collect()
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert components(expected, roots.items()) == expected
    assert len(set(roots.values())) == len(set(expected.values()))


def test_near_dedup_matches_brute_force_and_keeps_one_row_per_group(spark):
    rng = random.Random(6)
    rows = make_edge_case_texts()
    for cluster in range(8):
        words = generate_text(rng, 600).split(" ")
        for revision in range(12):
            words[rng.randrange(len(words))] = "edited"
            rows.append((1000 - 20 * cluster - revision, " ".join(words)))
    fingerprints = [simhash((text or "").encode()) for _, text in rows]
    group_by_fingerprint = components(fingerprints, close(fingerprints, 2))
    ids_by_group = defaultdict(list)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_group[group_by_fingerprint[fingerprint]].append(doc_id)
    min_id_by_group = {
        group: min(ids, key=id_order) for group, ids in ids_by_group.items()
    }
    assert max(map(len, min_id_by_group)) > 3

    docs_df = with_conflicting_columns(make_texts_df(spark, rows))
    expected = [
        (row[0], fp, min_id_by_group[group_by_fingerprint[fp]])
        for row, fp in zip(rows, fingerprints)
    ]
    assert_same_rows(group_near_copies(docs_df).collect(), expected)
    deduped_rows = drop_near_duplicates(docs_df).select("doc_id", "text").collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        min_id_by_group.values()
    )
    assert {
        group_by_fingerprint[simhash((row.text or "").encode())] for row in deduped_rows
    } == set(min_id_by_group)
