"""Vectorized NumPy and Arrow helpers for processing batches of text inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

ASCII_WHITESPACE = b" \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive rows that are equal in all columns."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changed)
    return starts, np.diff(starts, append=len(changed))


def sort_and_count(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the values in place and return the distinct values with their counts."""
    values.sort()
    starts, lengths = runs(values)
    return values[starts], lengths


def group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of the hash rows, and the start and length of each group of equal rows."""
    order = np.argsort(hashes[:, 0])
    starts, lengths = runs(*hashes[order].T)
    if (np.diff(hashes[order[starts], 0]) == 0).any():
        order = np.lexsort(hashes.T[::-1])
        starts, lengths = runs(*hashes[order].T)
    return order, starts, lengths


def compute_run_ids(*columns: np.ndarray) -> np.ndarray:
    """Return the index of the run that each row belongs to, as defined by ``runs``."""
    _, lengths = runs(*columns)
    return np.repeat(np.arange(len(lengths)), lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of true values in the mask."""
    starts, lengths = runs(mask)
    return starts[mask[starts]], lengths[mask[starts]]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any range ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is at most ``limit``."""
    for start, length in zip(*runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash, using the constants of the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_words_128(words: list[bytes]) -> np.ndarray:
    """Return each word's 128-bit hash as a row of two uint64 values."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, words)), "<u8").reshape(-1, 2)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    """Convert the texts to a list of UTF-8 bytes. Nulls are treated as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_str_list(texts: pa.Array) -> list[str]:
    """Decode the texts, replacing invalid UTF-8 with U+FFFD. Nulls are treated as empty."""
    return [text.decode(errors="replace") for text in to_bytes_list(texts)]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split the texts on ASCII whitespace, returning a flat word array and each text's offset in it."""
    data, offsets = flatten_to_bytes(texts)
    is_space = is_whitespace(data)
    after_boundary = np.append(True, is_space)
    before_boundary = np.append(is_space, True)
    after_boundary[offsets] = before_boundary[offsets] = True
    starts = np.flatnonzero(after_boundary[:-1] > is_space)
    inclusive_ends = np.flatnonzero(before_boundary[1:] > is_space)
    word_bytes = np.frombuffer(
        data.tobytes().translate(None, ASCII_WHITESPACE), np.uint8
    )
    return to_binary_array(
        word_bytes, lengths_to_offsets(inclusive_ends - starts + 1)
    ), np.searchsorted(starts, offsets)
