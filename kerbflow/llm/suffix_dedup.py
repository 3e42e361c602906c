"""Byte-level substring deduplication using run-length Burrows-Wheeler indexes.

A corpus-wide index is too large for one task, and querying every partial index with every document
is quadratic. The text is therefore shuffled first to co-locate all occurrences of a substring:

1. Each window (a substring of the minimum length) has a minimizer, or seed: the smallest hash of
   its shorter substrings. Equal windows have equal seeds. A global aggregation finds the seeds
   shared between documents.
2. Passages around a shared seed are grouped by the first document that contains it (the owner).
   Each group is a small, highly repetitive corpus, which suits a run-length index.
3. A seed too frequent for one group is replaced by the hashes of its full windows. If such a hash
   is still a hot key, its group is salted and the first occurrence is replicated to every salt.

Hashes are used only for routing. Within each group, the earlier half of the documents is indexed
and queried with the later half, then both halves are processed recursively. Only the resulting
matching statistics determine what is removed.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import (
    to_binary_array,
    ranges_to_mask,
    sliding_uint64,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    compute_run_ids,
    runs,
    mix64,
    segment_sums,
    iter_batch_slices,
    find_true_runs,
)
from kerbflow.llm.blocks import (
    BLOCK_BYTES,
    SHORT_HASH_MASK,
    Blocks,
    Tally,
    merge_block_counts,
    get_doc_sort_keys,
)
from kerbflow.llm.run_index import Pieces, RunIndex

# Number of bytes hashed at a time.
WORD_BYTES = 8
# Short seeds keep the global aggregation small. Within a task, longer seeds prune more candidates.
ROUTING_SEED_RATIO = 0.55
GROUP_SEED_RATIO = 0.75
# Approximate maximum number of occurrences of one window in a group.
GROUP_COPIES_THRESHOLD = 512
BLOCKS_PER_SHARD = 8
# Passages are indexed and queried in overlapping chunks of this many windows.
WINDOWS_PER_CHUNK = 400
# Approximate amount of text per index and per query batch.
INDEX_BYTES = 2**20

PASSAGE_SCHEMA = "block long, start long, doc long, owner long, salts long, text binary"
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of 64-bit words that exactly cover a string of ``length`` bytes."""
    return [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]


def _hash_words(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the 64-bit word at each byte offset, after padding ``data`` with ``length`` zeros."""
    return mix64(sliding_uint64(np.append(data, np.zeros(length, np.uint8))))


def _compute_minimizers(
    word_hashes: np.ndarray, length: int, seed_ratio: float
) -> np.ndarray:
    """Return each window's minimum hash over substrings of ``seed_ratio`` times its length."""
    seed_bytes = max(int(length * seed_ratio), WORD_BYTES)
    num_candidates = length - seed_bytes + 1
    shifts = _word_offsets(seed_bytes)
    min_hashes = np.zeros(len(word_hashes) - length + num_candidates, np.uint64)
    for shift, factor in zip(shifts, mix64(np.array(shifts) + 1) | 1):
        min_hashes += word_hashes[shift:][: len(min_hashes)] * factor
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return min_hashes


def _find_minimizer_runs(
    seeds: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the start, window count and text index of each run of windows with the same seed."""
    is_run_start = np.concatenate([[True], seeds[1:] != seeds[:-1]])
    is_run_start[offsets] = True
    bounds = np.flatnonzero(is_run_start)
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    num_windows = (
        np.minimum(bounds[1:], offsets[text_idx + 1] - length + 1) - bounds[:-1]
    )
    return np.stack([bounds[:-1], num_windows, text_idx]).compress(
        num_windows > 0, axis=1
    )


class _BlockWindows:
    """A block's windows, grouped into runs with the same document and seed."""

    def __init__(self, block: pa.Table, length: int, family_copies: int):
        self.length = length
        self.family_copies = family_copies
        self.block = block["block"][0]
        self.data, offsets = flatten_to_bytes(block["text"])
        self.words = _hash_words(self.data, length)
        seeds = _compute_minimizers(self.words, length, ROUTING_SEED_RATIO)
        self.starts, self.windows, row = _find_minimizer_runs(seeds, offsets, length)
        self.doc = get_doc_sort_keys(block)[row]
        self.seeds = Tally(mix64(seeds[self.starts, None]) & SHORT_HASH_MASK, self.doc)

    def crowded(self, seed_counts: pa.Table) -> tuple[np.ndarray, np.ndarray, Tally]:
        """Return the starts, document keys and hash counts of windows whose seed is a hot key."""
        is_hot = (
            self.seeds.updated(seed_counts).count[self.seeds.slot_of]
            > self.family_copies
        )
        starts = concat_ranges(self.starts[is_hot], self.windows[is_hot])
        docs = np.repeat(self.doc[is_hot], self.windows[is_hot])
        hashes = np.array([[1], [2]], np.uint64)
        for shift in _word_offsets(self.length):
            hashes = mix64(hashes ^ self.words[starts + shift])
        return starts, docs, Tally(hashes.T, docs)

    def passages(self, seed_counts: pa.Table, window_counts: pa.Table) -> pa.Table:
        """Merge consecutive windows with the same group and salt count into maximal passages."""
        starts, docs, tally = self.crowded(seed_counts)
        seed_slot = self.seeds.slot_of
        seed_mask = self.seeds.shared[seed_slot] & (
            self.seeds.count[seed_slot] <= self.family_copies
        )
        owners = self.seeds.first_doc[seed_slot]
        seed_routes = [
            self.starts,
            self.windows,
            self.doc,
            owners,
            np.ones_like(seed_slot),
        ]

        window_slot = tally.updated(window_counts).slot_of
        owners = tally.first_doc[window_slot]
        # Round up to a power of two so adjacent windows usually agree and stay in one passage.
        num_salts = 2 ** np.ceil(
            np.log2(np.ceil(tally.count / self.family_copies))
        ).astype(np.int64)
        is_first = tally.first_seen[window_slot] == np.arange(len(window_slot))
        window_mask = tally.shared[window_slot] & (is_first | (docs > owners))
        window_routes = [
            starts,
            np.ones_like(window_slot),
            docs,
            owners,
            num_salts[window_slot],
        ]

        routes = np.hstack(
            [
                np.stack(seed_routes)[:, seed_mask],
                np.stack(window_routes)[:, window_mask],
            ]
        )
        start, num_windows, doc, owner, num_salts = routes[:, np.argsort(routes[0])]
        first_idx, _ = runs(
            start - lengths_to_offsets(num_windows)[:-1], doc, owner, num_salts
        )
        sizes = np.add.reduceat(num_windows, first_idx) + self.length - 1
        return pa.table(
            {
                "block": pa.repeat(self.block, len(first_idx)),
                "start": start[first_idx],
                "doc": doc[first_idx],
                "owner": owner[first_idx],
                "salts": num_salts[first_idx],
                "text": to_binary_array(
                    self.data[concat_ranges(start[first_idx], sizes)],
                    lengths_to_offsets(sizes),
                ),
            }
        )


def _chunk_runs(window_runs: Pieces, length: int) -> Pieces:
    """Merge adjacent runs of windows and split their text into chunks of bounded length."""
    first_idx, _ = runs(window_runs.start - lengths_to_offsets(window_runs.length)[:-1])
    starts = window_runs.start[first_idx]
    counts = np.add.reduceat(window_runs.length, first_idx)
    num_chunks = -(-counts // WINDOWS_PER_CHUNK)
    chunk_starts = np.repeat(starts, num_chunks) + WINDOWS_PER_CHUNK * concat_ranges(
        0, num_chunks
    )
    num_windows = np.minimum(
        np.repeat(starts + counts, num_chunks) - chunk_starts, WINDOWS_PER_CHUNK
    )
    return Pieces(
        chunk_starts,
        num_windows + length - 1,
        np.repeat(window_runs.part[first_idx], num_chunks),
    )


def _find_long_matches(
    data: np.ndarray,
    window_runs: Pieces,
    seeds: np.ndarray,
    is_later: np.ndarray,
    length: int,
) -> Iterator[np.ndarray]:
    """Yield starts of windows in later runs that also occur in an earlier run of their partition.

    To avoid wasted work, a run is indexed or queried only if its seed occurs on the other side.
    """
    seed_ids = pc.dictionary_encode(seeds ^ mix64(window_runs.part)).indices.to_numpy()

    def semi_join_on_seed(left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        return left_rows[
            np.isin(seed_ids[left_rows], seed_ids[right_rows], kind="table")
        ]

    later = np.flatnonzero(is_later)
    earlier = semi_join_on_seed(np.flatnonzero(~is_later), later)
    distance_to_next = np.diff(window_runs.start[earlier], append=len(data))
    for batch in iter_batch_slices(
        np.minimum(distance_to_next, window_runs.length[earlier] + length), INDEX_BYTES
    ):
        index = RunIndex(
            data, _chunk_runs(window_runs.take(earlier[batch]), length), length
        )
        candidates = _chunk_runs(
            window_runs.take(semi_join_on_seed(later, earlier[batch])), length
        )
        for queries in map(
            candidates.take, iter_batch_slices(candidates.length, INDEX_BYTES)
        ):
            is_full_match = index.matching_statistics(data, queries) >= length
            yield concat_ranges(queries.start, queries.length)[is_full_match]


def _find_duplicate_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    group: np.ndarray,
    doc: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a mask of the starts of windows that occur in an earlier document of the same group.

    Passages must be sorted by group and document. Each level halves the previous level's
    partitions. Fully matched runs are dropped from later levels, since the earlier occurrence
    covers the same matches.
    """
    doc_idx = compute_run_ids(group, doc)
    group_starts, group_sizes = runs(group)
    rank = doc_idx - np.repeat(doc_idx[group_starts], group_sizes)
    seeds = _compute_minimizers(_hash_words(data, length), length, GROUP_SEED_RATIO)
    starts, num_windows, passage_idx = _find_minimizer_runs(seeds, offsets, length)
    is_duplicate = np.zeros(len(data), bool)
    for level in reversed(range(int(rank.max()).bit_length())):
        window_runs = Pieces(
            starts,
            num_windows,
            compute_run_ids(group, rank >> (level + 1))[passage_idx],
        )
        is_later = (rank[passage_idx] >> level) % 2 == 1
        for match_starts in _find_long_matches(
            data, window_runs, seeds[starts], is_later, length
        ):
            is_duplicate[match_starts] = True
        bounds = np.column_stack([starts, starts + num_windows]).ravel()
        is_active = ~np.logical_and.reduceat(is_duplicate, bounds)[::2]
        starts = starts[is_active]
        num_windows = num_windows[is_active]
        passage_idx = passage_idx[is_active]
    return is_duplicate


def _find_duplicate_spans(passages: pa.Table, length: int) -> pa.Table:
    """Return the spans to remove from a shard's passages, as byte offsets within their blocks."""
    passages = passages.sort_by(
        [(name, "ascending") for name in ("owner", "salt", "doc")]
    )
    group = compute_run_ids(passages["owner"].to_numpy(), passages["salt"].to_numpy())
    doc = passages["doc"].to_numpy()
    texts = passages["text"].combine_chunks()

    # Copies of a passage in its first document share one result, and all later copies share
    # another, so only one representative of each class needs to be matched.
    text_id = group * len(doc) + texts.dictionary_encode().indices.to_numpy()
    _, first_copy, text_id = np.unique(text_id, return_index=True, return_inverse=True)
    class_id = 2 * text_id + (doc > doc[first_copy][text_id])
    _, first_in_class, class_id = np.unique(
        class_id, return_index=True, return_inverse=True
    )
    representatives, rep_idx = np.unique(first_in_class[class_id], return_inverse=True)

    data, offsets = flatten_to_bytes(texts.take(representatives))
    is_duplicate = _find_duplicate_windows(
        data, offsets, group[representatives], doc[representatives], length
    )
    starts, counts = find_true_runs(is_duplicate)
    first_span = np.searchsorted(starts, offsets)
    span_counts = np.diff(first_span)[rep_idx]
    span_idx = concat_ranges(first_span[rep_idx], span_counts)
    start = starts[span_idx] + np.repeat(
        passages["start"].to_numpy() - offsets[rep_idx], span_counts
    )
    block = np.repeat(passages["block"].to_numpy(), span_counts)
    return pa.table(
        {"block": block, "start": start, "end": start + counts[span_idx] + length - 1}
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    data, offsets = flatten_to_bytes(block["text"])
    is_removed = ranges_to_mask(
        len(data), spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    row_idx = np.repeat(np.arange(block.num_rows, dtype=np.int32), np.diff(offsets))
    starts, lengths = runs(is_removed, row_idx)
    starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
    relative_starts = starts - offsets[row_idx[starts]]
    bounds = pa.StructArray.from_arrays(
        [relative_starts, relative_starts + lengths], ["start", "end"]
    )
    n_removed = segment_sums(is_removed, offsets)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "spans": pa.ListArray.from_arrays(np.searchsorted(starts, offsets), bounds),
            "kept": to_binary_array(
                data[~is_removed], offsets - lengths_to_offsets(n_removed)
            ),
        }
    )


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    family_copies: int = GROUP_COPIES_THRESHOLD,
) -> DataFrame:
    """Remove byte substrings that also occur in a document with a smaller id.

    Return ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes for
    each row. A byte of the UTF-8 text is removed if it falls in a duplicate substring of
    ``min_length`` bytes. Matching uses the original input. Spans are maximal ``[start, end)``
    ranges and may split a multi-byte character. Repeats within a document, or among rows with the
    same id, are kept. Null text is treated as empty; text shorter than ``min_length`` is unchanged.
    """
    if min_length < WORD_BYTES:
        raise ValueError(f"the minimum length must be at least {WORD_BYTES} bytes")

    def build_windows(block: pa.Table) -> _BlockWindows:
        return _BlockWindows(block, min_length, family_copies)

    blocks = Blocks.of(docs, block_bytes)
    seed_counts = merge_block_counts(
        blocks, lambda block: build_windows(block).seeds, 1
    )
    window_counts = merge_block_counts(
        blocks,
        lambda block, counts: build_windows(block).crowded(counts)[-1],
        2,
        seed_counts,
    )
    passages = blocks.apply(
        lambda block, *counts: build_windows(block).passages(*counts),
        PASSAGE_SCHEMA,
        seed_counts,
        window_counts,
    )
    all_salts = F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)
    hashed_salt = F.array(F.pmod(F.xxhash64("block", "start"), "salts"))
    salts = F.when(F.col("doc") == F.col("owner"), all_salts).otherwise(hashed_salt)
    shard = F.pmod(
        F.xxhash64("owner", "salt"), F.lit(ceil(blocks.count / BLOCKS_PER_SHARD))
    )
    sharded = passages.withColumn("salt", F.explode(salts)).withColumn("shard", shard)
    spans = sharded.groupBy("shard").applyInArrow(
        lambda table: _find_duplicate_spans(table, min_length),
        "block long, start long, end long",
    )
    return blocks.apply(_remove_spans, RESULT_SCHEMA, spans)
