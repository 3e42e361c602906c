"""Tests for top-k vector search against a brute-force reference."""

from math import floor, inf, nan

import numpy as np
import pytest

from kerbflow.llm import vector_search
from kerbflow.llm.vector_search import quantize_embeddings, search_top_k
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def make_embeddings_df(spark, rows):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_conflicting_columns(embeddings_df)


def clamp_to_long(value: int) -> int:
    return min(max(value, -(2**63)), 2**63 - 1)


def brute_force_knn(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [clamp_to_long(floor(256 * x)) for x in vector])
        for vec_id, vector in rows
    ]
    ranked = []
    for query_id in {vec_id for vec_id, _ in vectors if vec_id % 5 == 0}:
        scores = sorted(
            (-clamp_to_long(sum(a * b for a, b in zip(query, vector))), vec_id)
            for query_vec_id, query in vectors
            if query_vec_id == query_id
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        ranked += [
            (query_id, rank, hit_id, -score)
            for rank, (score, hit_id) in enumerate(scores[:k], 1)
        ]
    return ranked


def test_handles_ties_clusters_and_edge_case_vectors_across_blocks(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 8)) / 3
    points[100:200] = points[100]
    points[200:300] = points[200] + rng.normal(size=(100, 8)) / 200
    valid_rows = list(zip(rng.permutation(400).tolist(), points.tolist()))
    valid_rows += [
        valid_rows[0],
        (-5, [0.0] * 8),
        (405, []),
        (410, [1.0]),
        (415, [-0.3] * 12),
    ]
    valid_rows += [(420, [3e6] * 8), (421, [3e6] * 7 + [3e6 + 0.01]), (10, [0.5] * 8)]
    valid_rows += [
        (425, [1e300]),
        (426, [-1e300]),
        (430, [1e9, 1e9]),
        (431, [1e9, 1 - 1e9]),
    ]
    invalid_rows = [(500, None), (505, [1.0, None]), (510, [nan]), (515, [-inf])]
    vectors_df = quantize_embeddings(
        make_embeddings_df(spark, [*valid_rows, *invalid_rows, (None, [9.0])]), 256
    )
    result_df = search_top_k(vectors_df, vectors_df.filter("vec_id % 5 = 0"), 5, 90, 30)
    assert_same_rows(result_df.collect(), brute_force_knn(valid_rows, 5))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_vectors(spark, count):
    rows = [(vec_id, [1.0 - vec_id, -0.001]) for vec_id in range(count)]
    vectors_df = quantize_embeddings(make_embeddings_df(spark, rows), 256)
    result_df = search_top_k(vectors_df, vectors_df.filter("vec_id = 0"), 5)
    assert_same_rows(result_df.collect(), brute_force_knn(rows, 5))


def test_components_at_packed_dtype_boundaries_stay_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 1)
    powers = [sign * 2**bits for bits in (7, 8, 15, 16, 31, 32) for sign in (1, -1)]
    rows = list(
        enumerate([(power - offset) / 256] for power in powers for offset in (0, 1))
    )
    vectors_df = quantize_embeddings(make_embeddings_df(spark, rows), 256)
    result_df = search_top_k(vectors_df, vectors_df.filter("vec_id % 5 = 0"), len(rows))
    assert_same_rows(result_df.collect(), brute_force_knn(rows, len(rows)))


def test_score_bounds_hold_and_prune_most_exact_vector_reads():
    exact_vectors = np.random.default_rng(2).integers(-100, 100, (8000, 32))
    accessed_rows = []

    class VectorAccessSpy:
        def __getitem__(self, rows):
            accessed_rows.extend(rows)
            return exact_vectors[rows]

    bounds = vector_search.iter_score_bounds(
        exact_vectors[:20], *vector_search.build_va_approximation(exact_vectors)
    )
    for query, (lower, upper) in zip(exact_vectors, bounds):
        scores = exact_vectors @ query
        assert (lower <= scores).all() and (scores <= upper).all()
        _, top_scores = vector_search.refine_top_k(
            query, lower, upper, VectorAccessSpy(), 5
        )
        assert top_scores.tolist() == sorted(scores)[:-6:-1]
    assert len(accessed_rows) < 0.01 * 20 * len(exact_vectors)
