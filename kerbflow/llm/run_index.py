"""A run-length Burrows-Wheeler transform (BWT) index, built by each task over its input passages.

The index stores the BWT runs and samples the suffix array only at run boundaries (Gagie, Navarro
and Prezza, 2018). Matching statistics are computed in one pass, with random access to the text
for comparisons (Boucher et al., 2021).
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbflow.llm.arrays import lengths_to_offsets, concat_ranges, runs

# Byte b is encoded as symbol b + 1. Symbol 0 is reserved as the segment terminator.
SYMBOL_BITS = 9


class Pieces(NamedTuple):
    """Segments of a byte array, sorted by partition (``part``). Matches never cross partitions."""

    start: np.ndarray
    length: np.ndarray
    part: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Pieces":
        """Return the segments at the given indices."""
        return Pieces(*(column[indices] for column in self))


def build_suffix_array(
    text: np.ndarray, ends: np.ndarray, partition: np.ndarray
) -> np.ndarray:
    """Build the suffix array by prefix doubling, skipping suffixes once their rank is unique.

    Suffixes are ordered by ``partition``, then by their symbols up to ``ends``, then by position.
    """
    size = len(text)
    suffix_array = np.arange(size)
    active_rows = np.arange(size)
    rank = np.empty(size, np.int64)
    key = partition - partition[0]
    prefix_length = (63 - int(key[-1]).bit_length()) // SYMBOL_BITS
    for shift in range(prefix_length):
        key = key << SYMBOL_BITS | text[np.minimum(suffix_array + shift, ends)]
    while len(active_rows):
        sort_order = np.argsort(key)
        suffix_array[active_rows] = suffixes = suffix_array[active_rows][sort_order]
        starts, lengths = runs(key[sort_order])
        rank[suffixes] = np.repeat(active_rows[starts], lengths)
        is_tied = np.repeat(lengths > 1, lengths)
        active_rows = active_rows[is_tied]
        suffixes = suffixes[is_tied]
        next_pos = suffixes + prefix_length
        next_rank = np.where(
            next_pos <= ends[suffixes], rank.take(next_pos, mode="clip"), suffixes
        )
        key = rank[suffixes] * size + next_rank
        prefix_length = 2 * prefix_length
    return suffix_array


class RunIndex:
    """An index over segments of ``data`` that finds matches of up to ``max_match_length`` bytes.

    Each run stores its ``symbol`` (with the partition in the high bits), its first and last row,
    the suffix array samples at those rows, and ``next_row``, the LF mapping of its first row.
    """

    def __init__(self, data: np.ndarray, segments: Pieces, max_match_length: int):
        offsets = lengths_to_offsets(segments.length + 1)
        self.size = int(offsets[-1])
        self.longest = max_match_length
        text = np.zeros(self.size + max_match_length, np.uint16)
        symbols = data[concat_ranges(segments.start, segments.length)] + np.uint16(1)
        text[concat_ranges(offsets[:-1], segments.length)] = symbols
        self.text_from = sliding_window_view(text, max_match_length)

        partition, ends = (
            np.repeat(values, segments.length + 1)
            for values in (segments.part, offsets[1:] - 1)
        )
        suffix_array = build_suffix_array(text[: self.size], ends, partition)
        inverse_suffix_array = np.empty_like(suffix_array)
        inverse_suffix_array[suffix_array] = np.arange(self.size)
        bwt = partition << SYMBOL_BITS | text[suffix_array - 1]
        starts, lengths = runs(bwt)
        keys = bwt[starts] * self.size + starts
        sort_order = np.argsort(keys)
        first = starts[sort_order]
        last = (starts + lengths - 1)[sort_order]
        self.keys = keys[sort_order]
        # Append a sentinel run that matches no symbol to handle lookups past either end.
        self.symbol = np.append(bwt[first], -1)
        self.first_row = np.append(first, 0)
        self.last_row = np.append(last, 0)
        self.first_sample = np.append(suffix_array[first], 1)
        self.last_sample = np.append(suffix_array[last], 1)
        self.next_row = inverse_suffix_array[self.first_sample - 1]

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mismatches = self.text_from[left] != self.text_from[right]
        return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self.longest)

    def _nearest_run_end(
        self, prev_run: np.ndarray, symbol: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Pick the symbol's previous or next run boundary by longest common prefix (LCP).

        Return the run, row, position and LCP length, which is -1 if the partition lacks the symbol.
        """

        def get_candidate(
            run: np.ndarray, rows: np.ndarray, samples: np.ndarray
        ) -> list[np.ndarray]:
            lcp = self._common_prefix(position, samples[run])
            return [
                run,
                rows[run],
                samples[run],
                np.where(self.symbol[run] == symbol, lcp, -1),
            ]

        predecessor = get_candidate(prev_run, self.last_row, self.last_sample)
        successor = get_candidate(prev_run + 1, self.first_row, self.first_sample)
        return np.where(predecessor[-1] >= successor[-1], predecessor, successor)

    def matching_statistics(self, data: np.ndarray, segments: Pieces) -> np.ndarray:
        """Return the length of the longest indexed match starting at each byte of each segment.

        All segments are scanned together, from their last byte to their first.
        """
        offsets = lengths_to_offsets(segments.length)
        statistics = np.empty(offsets[-1], np.int32)
        longest_first = np.argsort(-segments.length, kind="stable")
        start, length, partition = segments.take(longest_first)
        input_end = start + length
        output_end = offsets[1:][longest_first]
        symbol_base = (partition << SYMBOL_BITS) + 1
        row, position, match_length = np.zeros((3, len(length)), np.int64)
        steps = np.arange(1, length.max(initial=0) + 1)
        for step, num_active in zip(steps, np.searchsorted(-length, -steps, "right")):
            row = row[:num_active]
            position = position[:num_active]
            match_length = match_length[:num_active]
            symbol = symbol_base[:num_active] + data[input_end[:num_active] - step]
            run = np.searchsorted(self.keys, symbol * self.size + row, "right") - 1
            can_extend = (
                (match_length > 0)
                & (self.symbol[run] == symbol)
                & (row <= self.last_row[run])
            )
            if len(mismatched := np.flatnonzero(~can_extend)):
                boundary = self._nearest_run_end(
                    run[mismatched], symbol[mismatched], position[mismatched]
                )
                run[mismatched], row[mismatched], position[mismatched], lcp = boundary
                match_length[mismatched] = np.minimum(match_length[mismatched], lcp)
            row = self.next_row[run] + row - self.first_row[run]
            position = position - 1
            match_length = np.minimum(match_length + 1, self.longest)
            statistics[output_end[:num_active] - step] = match_length
        return statistics
