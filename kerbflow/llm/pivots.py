"""Find all pairs of 64-bit fingerprints within a Hamming distance, using pivot-based pruning.

By the triangle inequality, the distance between two fingerprints is at least the difference between
their distances to any reference fingerprint, or pivot. A pair is pruned when that difference exceeds
the threshold ``r`` for some pivot, and only the remaining candidates are compared bit by bit.

The pivots also partition the work. With the bits split into ``r + 1`` bands, a similar pair matches
exactly on at least one band, and so has equal distances to every pivot when measured on that band.
Fingerprints with such equal distances form a cell. An oversized cell is split again using a band of
the remaining bits and more pivots, so cells stay small and no similar pair is missed.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import mix64
from kerbflow.support.joins import with_group_aggregates
from kerbflow.support.scratch import materialize_to_parquet
from kerbflow.support.spread import get_shuffle_partitions

PIVOTS = mix64(np.arange(1, 33))
PIVOTS_PER_SPLIT = 4
MAX_CELL_ROWS = 1024
ROWS_PER_TASK = 2**17


def compute_pivot_distances(
    fingerprints: np.ndarray, bit_mask: int = 2**64 - 1
) -> np.ndarray:
    """Return a row per fingerprint with its Hamming distance to each pivot, within ``bit_mask``."""
    differing_bits = (fingerprints.view(np.uint64)[:, None] ^ PIVOTS) & bit_mask
    return np.bitwise_count(differing_bits).astype(np.int8)


def _build_band_masks(free_mask: int, num_bands: int) -> list[int]:
    bits = [1 << bit for bit in range(64) if free_mask >> bit & 1]
    return [sum(bits[band::num_bands]) for band in range(num_bands)]


def _split_cells(cells_df: DataFrame, max_distance: int, num_pivots: int) -> DataFrame:
    """Assign each fingerprint to one child ``cell`` per band of its unused (``free``) bits."""

    def assign_child_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints, parent_cells, free_masks = (
                column.to_numpy() for column in batch.columns
            )
            for free_mask in np.unique(free_masks.view(np.uint64)).tolist():
                selected = free_masks.view(np.uint64) == free_mask
                for band_mask in _build_band_masks(free_mask, max_distance + 1):
                    remaining_masks = np.full(
                        selected.sum(), free_mask ^ band_mask, np.uint64
                    )
                    cell_ids = mix64(mix64(parent_cells[selected]) ^ remaining_masks)
                    for distances in compute_pivot_distances(
                        fingerprints[selected], ~remaining_masks[0]
                    ).T[:num_pivots]:
                        cell_ids = mix64(cell_ids + distances.astype(np.uint64))
                    columns = [
                        fingerprints[selected],
                        cell_ids.view(np.int64),
                        remaining_masks.view(np.int64),
                    ]
                    yield pa.record_batch(columns, batch.schema.names)

    input_df = cells_df.select("fingerprint", "cell", "free")
    return input_df.mapInArrow(
        assign_child_cells, "fingerprint long, cell long, free long"
    )


def find_pairs_within_cells(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs within ``max_distance`` that share a cell, one pair per column.

    Rows are sorted by cell and by distance to the last pivot. Each row is compared with the following
    rows only while their distances to that pivot differ by at most ``max_distance``.
    """
    distances = compute_pivot_distances(fingerprints)
    order = np.lexsort((distances[:, -1], cell_ids))
    fingerprints = fingerprints[order]
    cell_ids = cell_ids[order]
    distances = distances[order]
    sort_key = distances[:, -1].copy()
    matches = [np.zeros((2, 0), np.int64)]
    rows = np.arange(len(cell_ids))
    offset = 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(cell_ids)]
        rows = rows[
            (cell_ids[rows + offset] == cell_ids[rows])
            & (sort_key[rows + offset] - sort_key[rows] <= max_distance)
        ]
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        pairs = np.stack([fingerprints[candidates], fingerprints[candidates + offset]])
        matches.append(
            pairs[
                :,
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance,
            ]
        )
    return np.hstack(matches)


def find_similar_pairs(
    distinct_df: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return all pairs (``low``, ``high``) of distinct ``fingerprint`` values within ``max_distance``."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    cells_df = distinct_df.select(
        "fingerprint", F.expr("0L AS cell"), F.expr("-1L AS free")
    )
    needs_split = (F.col("size") > max_cell_rows) & (F.bit_count("free") > max_distance)
    levels: list[DataFrame] = []
    while not levels or not cells_df.isEmpty():
        split_df = materialize_to_parquet(
            _split_cells(cells_df, max_distance, PIVOTS_PER_SPLIT * (len(levels) + 1))
        )
        counted_df = materialize_to_parquet(
            with_group_aggregates(
                split_df, ["cell"], {"size": F.count("*")}, ["fingerprint"]
            )
        )
        levels.append(
            counted_df.filter((F.col("size") > 1) & ~needs_split).select(
                "fingerprint", "cell"
            )
        )
        cells_df = counted_df.filter(needs_split)

    def find_bucket_pairs(bucket: pa.Table) -> pa.Table:
        columns = bucket["fingerprint"].to_numpy(), bucket["cell"].to_numpy()
        pairs = find_pairs_within_cells(*columns, max_distance)
        return pa.table({"low": pairs.min(axis=0), "high": pairs.max(axis=0)})

    leaf_cells_df = reduce(DataFrame.union, levels)
    num_buckets = max(
        ceil(leaf_cells_df.count() / ROWS_PER_TASK),
        4 * get_shuffle_partitions(leaf_cells_df),
    )
    buckets = leaf_cells_df.withColumn(
        "share", F.pmod("cell", F.lit(num_buckets))
    ).groupBy("share")
    return buckets.applyInArrow(find_bucket_pairs, "low long, high long").distinct()
