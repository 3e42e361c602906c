"""Exact top-k inner product search using vector-approximation (VA) files (Weber et al., 1998).

Vectors are hash-partitioned into blocks. Each block gets a VA-file that maps every component to a
cell of a per-dimension grid. A search scans the cells to bound each score, then scores the exact
vectors in descending order of upper bound until no remaining candidate can enter the top k. The
distance here is the negated score, so its lower bound is the score's upper bound.

Each pair of query block and vector block is processed in a task of bounded size, without any
broadcast. The task emits only k rows per query and block. A block is replicated once per block of
the other side, so blocks are as large as a task can hold and use the narrowest integer type.
"""

from collections.abc import Iterator
from io import BytesIO
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.support.ranking import top_n_per_group
from kerbflow.support.spread import get_shuffle_partitions

CELLS_PER_DIMENSION = 32
# Approximate limits on the rows (vectors or queries) and total components per block.
BLOCK_ROWS = 2**16
BLOCK_COMPONENTS = 2**22
# Number of score bounds that a task holds in memory at a time.
MAX_BOUNDS_PER_SCAN = 2**21
# Bounds are computed in doubles and widened by this relative margin to absorb rounding error.
ROUNDING_MARGIN = 1e-9
INT64_INFO = np.iinfo(np.int64)

VA_FILE_SCHEMA = "block long, ids binary, grid binary, cells binary, exact binary"
QUERY_BATCH_SCHEMA = "batch long, query_ids binary, queries binary"
HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each ``embedding`` value x to floor(scale * x).

    Drops rows with a null id, and vectors that are null or contain a null, NaN or infinity.
    Components that overflow a long are clamped to its range.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < inf)
    valid_df = embeddings.filter(F.isnotnull("vec_id") & is_finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _block_to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids in ascending order and its vectors as rows of a zero-padded matrix."""
    block = block.sort_by("vec_id")
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return block["vec_id"].to_numpy(), matrix


def _serialize_arrays(**arrays: np.ndarray) -> dict[str, list[bytes]]:
    """Serialize each array to a single-row binary column, using the narrowest signed dtype."""
    columns = {}
    for name, values in arrays.items():
        dtype = np.min_scalar_type(min(values.min(), ~values.max()))
        buffer = BytesIO()
        np.save(buffer, values.astype(dtype))
        columns[name] = [buffer.getvalue()]
    return columns


def _deserialize_arrays(row: pa.StructScalar, *names: str) -> list[np.ndarray]:
    return [np.load(BytesIO(row[name].as_py())).astype(np.int64) for name in names]


def build_va_approximation(exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each component's cell index and a grid of min and max values per dimension and cell.

    Cells are equi-depth: each holds roughly the same number of its dimension's values.
    """
    cells = np.empty(exact.shape, np.uint8)
    grid = np.zeros((2, exact.shape[1], CELLS_PER_DIMENSION), np.int64)
    for dimension, values in enumerate(exact.T):
        ordered = np.sort(values)
        cell_mins = ordered[
            np.arange(CELLS_PER_DIMENSION) * len(ordered) // CELLS_PER_DIMENSION
        ]
        cells[:, dimension] = np.searchsorted(cell_mins, values, "right") - 1
        ends = np.append(np.searchsorted(ordered, cell_mins[1:]), len(ordered))
        grid[:, dimension] = cell_mins, ordered[ends - 1]
    return cells, grid


def iter_score_bounds(
    queries: np.ndarray, cells: np.ndarray, grid: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each query, the lower and upper score bounds implied by each vector's cells."""
    cell_mins, cell_maxes = grid[:, np.arange(cells.shape[1]), cells].astype(float)
    centres = (cell_maxes + cell_mins) / 2
    radii = (cell_maxes - cell_mins) / 2 + ROUNDING_MARGIN * np.maximum(
        cell_maxes, -cell_mins
    )
    chunk_size = ceil(MAX_BOUNDS_PER_SCAN / len(cells))
    limits = (-(2.0**63), 2.0**63)
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size].astype(float)
        for midpoint, max_error in zip(chunk @ centres.T, np.abs(chunk) @ radii.T):
            yield (midpoint - max_error).clip(*limits), (midpoint + max_error).clip(
                *limits
            )


def _inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact scores, falling back to arbitrary-precision integers if int64 may overflow."""
    if (np.fabs(rows) @ np.fabs(query)).max() < 2.0**62:
        return rows @ query
    return (
        (rows.astype(object) @ query.astype(object))
        .clip(INT64_INFO.min, INT64_INFO.max)
        .astype(np.int64)
    )


def refine_top_k(
    query: np.ndarray, lower: np.ndarray, upper: np.ndarray, exact: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top k rows of ``exact``, breaking ties by lowest index.

    Rows with bounds of -inf are excluded. Candidates are scored in batches that start at k rows
    and double in size.
    """
    threshold = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
    candidates = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
    candidates = candidates[np.argsort(-upper[candidates])]
    top_idx = candidates[:0]
    scores = np.zeros(0, np.int64)
    batch_size = k
    while len(candidates) and (len(top_idx) < k or upper[candidates[0]] >= scores[-1]):
        batch = candidates[:batch_size]
        candidates = candidates[batch_size:]
        batch_size = 2 * batch_size
        top_idx = np.append(top_idx, batch)
        scores = np.append(scores, _inner_products(exact[batch], query))
        order = np.lexsort((top_idx, ~scores))[:k]
        top_idx, scores = top_idx[order], scores[order]
    return top_idx, scores


def _build_va_file(block: pa.Table) -> pa.Table:
    ids, exact = _block_to_matrix(block)
    cells, grid = build_va_approximation(exact)
    columns = _serialize_arrays(ids=ids, grid=grid, cells=cells, exact=exact)
    return pa.table({"block": block["block"][:1], **columns})


def _build_query_batch(block: pa.Table) -> pa.Table:
    ids, queries = _block_to_matrix(block)
    return pa.table(
        {
            "batch": block["batch"][:1],
            **_serialize_arrays(query_ids=ids, queries=queries),
        }
    )


def _search_va_file(block_pair: pa.StructScalar, k: int) -> pa.RecordBatch:
    """Search one VA-file with one batch of queries and return the top k hits per query."""
    ids, grid, cells, exact = _deserialize_arrays(
        block_pair, "ids", "grid", "cells", "exact"
    )
    query_ids, queries = _deserialize_arrays(block_pair, "query_ids", "queries")
    num_dims = min(exact.shape[1], queries.shape[1])
    grid, cells, exact, queries = (
        array[:, :num_dims] for array in (grid, cells, exact, queries)
    )
    hits = []
    bounds = iter_score_bounds(queries, cells, grid)
    for query_id, query, (lower, upper) in zip(query_ids, queries, bounds):
        self_matches = slice(
            np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right")
        )
        lower[self_matches] = upper[self_matches] = -np.inf
        top_idx, scores = refine_top_k(query, lower, upper, exact, k)
        hits.append(np.stack([np.full(len(top_idx), query_id), ids[top_idx], scores]))
    return pa.record_batch(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _assign_blocks(
    vectors: DataFrame, name: str, max_rows: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Hash vectors into ``min_blocks`` blocks, or more if needed; also return the block count."""
    count, num_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = max(
        ceil(count / max_rows),
        ceil(count * (num_dims or 0) / BLOCK_COMPONENTS),
        min_blocks,
    )
    block_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks))
    return vectors.select("vec_id", "vector", block_id.alias(name)), num_blocks


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    vectors_per_block: int = BLOCK_ROWS,
    queries_per_block: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to k top vectors per query.

    Both inputs use the output schema of ``quantize_embeddings``. A query never matches a vector
    with the same id, and ties are broken by the smaller id. Shorter vectors are zero-padded.
    Duplicate vectors are separate candidates, and queries that share an id share one ranking.
    Scores that overflow a long are clamped to its range.
    """
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    query_blocks, batch_count = _assign_blocks(queries, "batch", queries_per_block, 1)
    vector_blocks, file_count = _assign_blocks(
        vectors, "block", vectors_per_block, ceil(cores / batch_count)
    )
    va_files = vector_blocks.groupBy("block").applyInArrow(
        _build_va_file, VA_FILE_SCHEMA
    )
    query_batches = query_blocks.groupBy("batch").applyInArrow(
        _build_query_batch, QUERY_BATCH_SCHEMA
    )
    num_partitions = 4 * min(file_count * batch_count, get_shuffle_partitions(vectors))

    def replicate(df: DataFrame, name: str, count: int) -> DataFrame:
        replica_id = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))
        return df.withColumn(name, replica_id).repartition(
            num_partitions, "block", "batch"
        )

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            yield from (
                _search_va_file(pair, k) for pair in record_batch.to_struct_array()
            )

    # Force a sort-merge join: each row is a whole block, so Spark would underestimate both sides.
    block_pairs = replicate(va_files, "batch", batch_count).join(
        replicate(query_batches, "block", file_count).hint("merge"), ["block", "batch"]
    )
    hits = block_pairs.mapInArrow(search_partition, HITS_SCHEMA)
    ranked = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")
