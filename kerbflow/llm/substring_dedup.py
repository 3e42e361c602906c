"""Word-level substring deduplication using difference-cover anchors.

A difference cover modulo ``v`` is a small set of residues whose differences give every residue.
For any two occurrences of a passage, some shift below ``v`` therefore moves both start positions
onto the cover. Short anchors are hashed only at cover positions, and every duplicate window
contains an anchor at the same offset in both occurrences.

Anchors shared between documents are extended in both directions to the surrounding windows. These
are matched by 128-bit hash in a second global aggregation rather than pairwise, so the cost stays
linear regardless of how many documents contain a passage.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import (
    to_bytes_list,
    ranges_to_mask,
    hash_words_128,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
    split_words,
)
from kerbflow.llm.blocks import (
    BLOCK_BYTES,
    SHORT_HASH_MASK,
    Blocks,
    Tally,
    merge_block_counts,
    get_doc_sort_keys,
)


def build_difference_cover(period: int) -> list[int]:
    """Greedily select residues whose differences give every residue modulo ``period``."""
    cover, uncovered = [0], set(range(1, period))

    def get_newly_covered(residue: int) -> set[int]:
        return uncovered & {
            sign * (residue - other) % period for other in cover for sign in (1, -1)
        }

    while uncovered:
        best = max(range(period), key=lambda residue: len(get_newly_covered(residue)))
        uncovered -= get_newly_covered(best)
        cover.append(best)
    return sorted(cover)


class _BlockWords:
    """A block's words, indexed consecutively across documents, with their anchors and windows."""

    def __init__(self, block: pa.Table, window: int):
        self.window = window
        self.period = (window + 1) // 2
        self.words, self.offsets = split_words(block["text"])
        word_counts = np.diff(self.offsets)
        self.doc = np.repeat(get_doc_sort_keys(block), word_counts)
        position = concat_ranges(0, word_counts)
        self.words_left = np.repeat(word_counts, word_counts) - position
        encoded = self.words.dictionary_encode()
        hash_lanes = hash_words_128(to_bytes_list(encoded.dictionary)).T
        self.word_hashes = [lane[encoded.indices.to_numpy()] for lane in hash_lanes]
        # After the largest shift, the anchor must still end inside the window.
        self.anchor_words = window - self.period + 1
        in_cover = np.isin(np.arange(self.period), build_difference_cover(self.period))
        fits_in_doc = self.words_left >= self.anchor_words
        self.anchors = np.flatnonzero(in_cover[position % self.period] & fits_in_doc)

    def _hashes(self, starts: np.ndarray, length: int, num_lanes: int) -> np.ndarray:
        sums = np.zeros((num_lanes, len(starts)), np.uint64)
        for shift, factor in enumerate(mix64(np.arange(1, length + 1)) | 1):
            for total, lane in zip(sums, self.word_hashes):
                total += lane[shift:][starts] * factor
        return sums.T

    def anchor_tally(self) -> Tally:
        """Count the anchor hashes in this block."""
        hashes = self._hashes(self.anchors, self.anchor_words, 1) & SHORT_HASH_MASK
        return Tally(hashes, self.doc[self.anchors])

    def extensions(self, anchor_counts: pa.Table) -> tuple[np.ndarray, Tally]:
        """Return the start positions and hash counts of windows that contain a shared anchor."""
        tally = self.anchor_tally().updated(anchor_counts)
        shared_anchors = self.anchors[tally.shared[tally.slot_of]]
        is_candidate = ranges_to_mask(
            len(self.doc),
            np.maximum(shared_anchors - self.period + 1, 0),
            shared_anchors + 1,
        )
        starts = np.flatnonzero(is_candidate & (self.words_left >= self.window))
        return starts, Tally(self._hashes(starts, self.window, 2), self.doc[starts])


def remove_repeated_word_runs(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove word sequences that also occur in a document with a smaller id.

    Return ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by
    spaces) for each row. A word is removed if it falls in a duplicate sequence of ``window``
    words. Matching uses the original input. Repeats within a document, or among rows with the same
    id, are kept. A null text has no words, and a text shorter than ``window`` keeps all its words.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def count_anchors(block: pa.Table) -> Tally:
        return _BlockWords(block, window).anchor_tally()

    def count_windows(block: pa.Table, anchor_counts: pa.Table) -> Tally:
        return _BlockWords(block, window).extensions(anchor_counts)[1]

    def deduplicate_block(
        block: pa.Table, anchor_counts: pa.Table, window_counts: pa.Table
    ) -> pa.Table:
        block_words = _BlockWords(block, window)
        starts, tally = block_words.extensions(anchor_counts)
        duplicate_starts = starts[
            tally.updated(window_counts).first_doc[tally.slot_of]
            < block_words.doc[starts]
        ]
        keep_mask = ~ranges_to_mask(
            len(block_words.doc), duplicate_starts, duplicate_starts + window
        )
        kept_counts = segment_sums(keep_mask, block_words.offsets)
        kept_words = pa.LargeListArray.from_arrays(
            lengths_to_offsets(kept_counts), block_words.words.filter(keep_mask)
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(block_words.offsets),
                "n_removed": np.diff(block_words.offsets) - kept_counts,
                "text": pc.binary_join(kept_words, b" "),
            }
        )

    blocks = Blocks.of(docs, block_bytes)
    anchor_counts = merge_block_counts(blocks, count_anchors, 1)
    window_counts = merge_block_counts(blocks, count_windows, 2, anchor_counts)
    schema = "doc_id long, n_words long, n_removed long, text binary"
    deduplicated = blocks.apply(deduplicate_block, schema, anchor_counts, window_counts)
    return deduplicated.withColumn("text", F.col("text").cast("string"))
