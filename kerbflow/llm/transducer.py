"""Streaming byte-pair encoding (BPE) with bounded lookahead, and incremental decoding.

Future input can change earlier tokens only through a chain of merges of increasing rank, each of
which extends one token further left (Berglund and van der Merwe, 2023). The longest such chain in
the merge list bounds the lookahead: tokens that end at least that far before the last byte read are
final, as are all tokens of a completed word. A stream of any length, even a single unbounded word,
can therefore be encoded with a constant-size buffer.
"""

import codecs
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd

from kerbflow.llm.arrays import concat_ranges, runs

Merge = tuple[str, str]

# Number of symbols read into the buffer per chunk.
SYMBOLS_PER_READ = 2**15
# Two out-of-vocabulary symbols act as word delimiters. MARK is also emitted in the output.
WORD_END, MARK = " ", "\n"
MARK_ID, NO_ID = -1, -2


def build_byte_alphabet() -> list[str]:
    """Return the printable character that represents each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_codes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(fallback_codes))
        for byte in range(0x100)
    ]


def compute_required_lookahead(merges: Sequence[Merge]) -> int:
    """Return the number of trailing symbols whose tokens can still change with further input.

    A change to the token right of a boundary propagates left through a merge (left, right), and
    continues through any later merge whose right side starts with that left token. One extra symbol
    is added because the last symbol is encoded differently if it ends the word.
    """
    token_ranks: dict[str, int] = {
        left + right: rank for rank, (left, right) in enumerate(merges)
    }
    chain_lengths: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(token_ranks.get(left, -1), token_ranks.get(right, -1)) > rank:
            raise ValueError(f"merge {rank} needs a token that a later merge makes")
        longest_chain = max(
            chain_lengths.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        chain_lengths[left] = max(chain_lengths.get(left, 0), longest_chain + len(left))
    return max(chain_lengths.values(), default=0) + 1


class MergeTransducer:
    """Encodes a stream of symbols as token ids, buffering unfinalized symbols in ``pending``.

    ``suffix`` is the end-of-word suffix that the vocabulary appends to a word's last symbol.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Merge],
        suffix: str,
        lookahead: int,
    ):
        self.pairs = pd.Index(
            [(ids[left] << 32) + ids[right] for left, right in merges]
        )
        self.products = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )
        self.inner_ids, self.last_ids = np.full((2, 0x200), NO_ID)
        for symbol in filter(ids.__contains__, build_byte_alphabet()):
            self.inner_ids[ord(symbol)] = ids[symbol]
            self.last_ids[ord(symbol)] = ids[symbol + suffix]
        self.inner_ids[ord(MARK)] = self.last_ids[ord(MARK)] = MARK_ID
        self.lookahead, self.pending = lookahead, ""

    def _ranks(self, tokens: np.ndarray, idx: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair at each index, or ``len(self.pairs)`` if unmergeable."""
        return self.pairs.get_indexer((tokens[idx] << 32) + tokens[idx + 1]) % (
            len(self.pairs) + 1
        )

    def _merged(self, tokens: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the id of the token starting at each symbol, or ``NO_ID``.

        Each iteration applies every word's lowest-rank merge, left to right, until none remain.
        """
        result = tokens.copy()
        positions = np.arange(len(tokens))
        ranks = np.append(self._ranks(tokens, positions[:-1]), len(self.pairs))
        while len(tokens):
            ends = np.flatnonzero(tokens < 0)
            lengths = np.diff(ends, prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, ends - lengths + 1), lengths
            )
            is_active = min_ranks < len(self.pairs)
            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            _, run_lengths = runs(merge_idx - np.arange(len(merge_idx)))
            merge_idx = merge_idx[concat_ranges(0, run_lengths) % 2 == 0]
            result[positions[merge_idx]] = tokens[merge_idx] = self.products[
                ranks[merge_idx]
            ]
            result[positions[merge_idx + 1]], is_active[merge_idx + 1] = NO_ID, False
            active_idx = np.flatnonzero(is_active)
            merge_idx = np.cumsum(is_active)[merge_idx] - 1
            tokens = tokens[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            # For the first token, index -1 wraps around to a word delimiter, which never merges.
            changed_idx = np.concatenate([merge_idx - 1, merge_idx])
            ranks[changed_idx] = self._ranks(tokens, changed_idx)
        return result

    def _advance(self, symbols: str) -> np.ndarray:
        buffer = self.pending + symbols
        code_points = np.frombuffer((buffer + WORD_END).encode("utf-16-le"), np.uint16)
        tokens = self.inner_ids[code_points]
        word_ends = np.flatnonzero(tokens[:-1] < 0)
        tokens[word_ends - 1] = self.last_ids[code_points[word_ends - 1]]
        tokens = self._merged(tokens)
        last_word_start = word_ends.max(initial=-1) + 1
        before_lookahead = tokens[: max(len(buffer) - self.lookahead + 1, 0)]
        stable_end = np.flatnonzero(before_lookahead != NO_ID).max(
            initial=last_word_start
        )
        self.pending = buffer[stable_end:]
        return tokens[:stable_end][tokens[:stable_end] != NO_ID].astype(np.int32)

    def feed(self, symbols: str) -> np.ndarray:
        """Consume more symbols and return the token ids that are now final."""
        offsets = range(0, max(len(symbols), 1), SYMBOLS_PER_READ)
        return np.concatenate(
            [self._advance(symbols[i : i + SYMBOLS_PER_READ]) for i in offsets]
        )


class TextDecoder:
    """Incrementally decodes token ids to text, given an id-to-bytes mapping and a token separator.

    The decoder tracks whether it has seen a token and buffers up to three bytes of an incomplete
    character. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, id_to_bytes: Mapping[int, bytes], separator: bytes = b""):
        self.bytes_of = id_to_bytes
        self.separator = separator
        self.started = False
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        """Decode more ids and return the characters that are now complete."""
        tokens = list(filter(None, map(self.bytes_of.get, ids)))
        prefix = self.separator if self.started and tokens else b""
        self.started = self.started or bool(tokens)
        return self.characters.decode(prefix + self.separator.join(tokens))

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        self.started = False
        return self.characters.decode(b"", final=True)
