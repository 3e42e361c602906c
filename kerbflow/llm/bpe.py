"""Encode documents to token ids and decode them, using a byte-level BPE tokenizer file.

The file's normalizer and pre-tokenizer run in the ``tokenizers`` library, since they depend on its
Unicode tables. Merging and decoding use the streaming state machines in ``transducer``.
Apart from a row's own text and ids, a task needs constant memory, and nothing is shuffled.
"""

import json
import re
from collections.abc import Iterator
from itertools import islice
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kerbflow.llm.arrays import lengths_to_offsets, to_str_list
from kerbflow.llm.frames import BatchTransform, with_computed_columns
from kerbflow.llm.transducer import (
    MARK,
    MARK_ID,
    WORD_END,
    MergeTransducer,
    TextDecoder,
    build_byte_alphabet,
    compute_required_lookahead,
)
from kerbflow.support.spread import repartition_small_scan

# Vocabularies are broadcast, so their size is capped.
MAX_TOKENIZER_BYTES = 2**26
# Number of characters read, or token ids decoded, at a time.
SEGMENT_CHARS = 2**12
# Uncached chunks from this many segments go through the transducer in one batch.
SEGMENTS_PER_BATCH = 256
# A task's token id cache is reset once its chunks exceed this many characters in total.
MAX_CACHED_CHARS = 2**22
# Maximum lookahead of any pre-tokenizer rule, such as the one for 'll.
SPLIT_LOOKAHEAD = 4

UNICODE_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN_LETTER = r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]"
# Normalization and pre-tokenization never cross the start of whitespace, or the boundary between
# letters and following ASCII punctuation.
CHUNK_PATTERN = re.compile(
    rf" {LATIN_LETTER}++(?=[ -/:-@])|[{UNICODE_WHITESPACE}]*[^{UNICODE_WHITESPACE}]+|\s+"
)
WORD_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)\s")
# Fast path for the most common chunk: a single word that can be normalized and mapped per character.
PLAIN_WORD_PATTERN = re.compile(f" {LATIN_LETTER}+")
# Excludes combining marks and Hangul vowels and finals, which NFC may compose with the previous character.
NFC_STARTER_PATTERN = regex.compile(
    r"[^\p{M}\p{Hangul_Syllable_Type=V}\p{Hangul_Syllable_Type=T}]"
)


def read_tokenizer(path: str) -> dict[str, Any]:
    """Load a local ``tokenizer.json`` and validate that it describes a plain byte-level BPE."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    spec = json.loads(Tokenizer.from_file(path).to_str())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    token_options = "single_word", "lstrip", "rstrip", "normalized"
    unsupported_options = [
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        *(token[name] for token in spec["added_tokens"] for name in token_options),
        last_step.get("add_prefix_space"),
    ]
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spec


def _iter_segments(text: str, boundary: "regex.Pattern[str]") -> Iterator[str]:
    """Yield text segments that each end at the first ``boundary`` after ``SEGMENT_CHARS`` characters."""
    start = 0
    while start < len(text):
        match = boundary.search(text, start + SEGMENT_CHARS)
        end = match.start() if match else len(text)
        yield text[start:end]
        start = end


class _PreTokenizer:
    """Converts a chunk to the vocabulary's byte-level symbols, appending ``WORD_END`` to each word."""

    def __init__(self, spec: dict[str, Any]):
        empty_model = spec["model"] | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(spec | {"model": empty_model}))
        self.normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = re.findall(LATIN_LETTER, bytes(range(256)).decode("latin-1"))
        self.spelling = {
            ord(letter): self.split(self.normalise(letter))[0][0] for letter in letters
        }
        self.spelling[ord(" ")] = self.split(" a")[0][0].removesuffix("a")

    def _streamed(self, chunk: str) -> Iterator[str]:
        """Pre-tokenize by segment, carrying over trailing characters since their word may continue."""
        segments = map(self.normalise, _iter_segments(chunk, NFC_STARTER_PATTERN))
        text = next(segments)
        for next_segment in segments:
            safe_end = max(len(text) - SPLIT_LOOKAHEAD, 0)
            for symbols, (start, end) in self.split(text):
                if end <= safe_end:
                    yield symbols + WORD_END
                elif start + SPLIT_LOOKAHEAD >= safe_end:
                    safe_end = min(start, safe_end)
                    break
                else:
                    safe_end -= 1
                    yield symbols[: len(text[start:safe_end].encode())]
                    break
            text = text[safe_end:] + next_segment
        yield from (symbols + WORD_END for symbols, _ in self.split(text))

    def __call__(self, chunk: str) -> str:
        if PLAIN_WORD_PATTERN.fullmatch(chunk):
            return chunk.translate(self.spelling) + WORD_END
        return "".join(self._streamed(chunk))


class StreamingEncoder:
    """Encodes texts to the same ids as the ``tokenizers`` library, without adding special tokens.

    Texts are read in segments and split into chunks. Chunks missing from the ``known`` cache are
    pre-tokenized and run through the transducer. Special tokens found in the text map to their own ids.
    """

    def __init__(self, spec: dict[str, Any], lookahead: int):
        model = spec["model"]
        self.spell = _PreTokenizer(spec)
        suffix = model["end_of_word_suffix"] or ""
        self.merger = MergeTransducer(
            model["vocab"], model["merges"], suffix, lookahead
        )
        added_tokens = spec["added_tokens"]
        self.specials = {
            token["content"]: np.int32(token["id"]).tobytes() for token in added_tokens
        }
        self.special = regex.compile(r"(\L<tokens>)", tokens=self.specials)
        self.known = dict(self.specials)
        self.remembered = 0

    def _chunks_by_step(self, text: str) -> Iterator[list[str]]:
        for part in self.special.splititer(text) if self.specials else [text]:
            if part in self.specials:
                yield [part]
            else:
                yield from map(
                    CHUNK_PATTERN.findall, _iter_segments(part, WORD_BOUNDARY_PATTERN)
                )

    def _learn(self, chunks: set[str]) -> None:
        if self.remembered > MAX_CACHED_CHARS:
            self.known, self.remembered = dict(self.specials), 0
        uncached = list(chunks.difference(self.known))
        ids = self.merger.feed(MARK.join([*map(self.spell, uncached), ""]))
        packed, start = ids.tobytes(), 0
        for chunk, end in zip(
            uncached, (np.flatnonzero(ids == MARK_ID) * ids.itemsize).tolist()
        ):
            self.known[chunk], start = packed[start:end], end + ids.itemsize
        self.remembered += sum(map(len, uncached))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        packed = [bytearray() for _ in texts]
        by_text = zip(packed, map(self._chunks_by_step, texts))
        segments = (
            (ids, chunks) for ids, text_segments in by_text for chunks in text_segments
        )
        while batch := list(islice(segments, SEGMENTS_PER_BATCH)):
            self._learn(set().union(*(chunks for _, chunks in batch)))
            for ids, chunks in batch:
                ids += b"".join(map(self.known.__getitem__, chunks))
        return [np.frombuffer(ids, np.int32) for ids in packed]


def build_text_decoder(spec: dict[str, Any], readable: bool = False) -> TextDecoder:
    """Build a decoder whose output matches the ``tokenizers`` library, including special tokens.

    If the file defines no decoder, the output is the token strings joined by spaces. With ``readable``,
    tokens are decoded to their raw bytes instead, with a space after each word.
    """
    id_to_token = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    special_tokens = {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    if spec["decoder"] is None and not readable:
        return TextDecoder(
            {token_id: token.encode() for token_id, token in id_to_token.items()}
            | special_tokens,
            b" ",
        )
    if not readable and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"a {spec['decoder']['type']} decoder is not supported")
    char_to_byte = {
        character: byte for byte, character in enumerate(build_byte_alphabet())
    }
    word_end = (spec["model"]["end_of_word_suffix"] or "") if readable else ""

    def token_to_bytes(token: str) -> bytes:
        stem = token.removesuffix(word_end)
        return bytes(map(char_to_byte.__getitem__, stem)) + b" " * (stem != token)

    return TextDecoder(
        {token_id: token_to_bytes(token) for token_id, token in id_to_token.items()}
        | special_tokens
    )


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``token_ids`` column without truncation or padding. Null or empty text gives an empty array."""
    spec = read_tokenizer(tokenizer_path)
    lookahead = compute_required_lookahead(spec["model"]["merges"])
    broadcast_spec = docs.sparkSession.sparkContext.broadcast(spec)

    def build_transform() -> BatchTransform:
        encoder = StreamingEncoder(broadcast_spec.value, lookahead)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(to_str_list(texts))
            return [
                pa.ListArray.from_arrays(
                    lengths_to_offsets([*map(len, ids)]), np.concatenate(ids)
                )
            ]

        return encode_batch

    texts_df = repartition_small_scan(
        docs.withColumn("text", F.col("text").cast("string"))
    )
    return with_computed_columns(
        texts_df, "text", "token_ids array<int>", build_transform
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Add a ``decoded`` column by decoding ``token_ids`` with the decoder from ``build_text_decoder``.

    A null array decodes to an empty string, and null or unknown ids are skipped.
    """
    broadcast_spec = encoded_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def build_transform() -> BatchTransform:
        decoder = build_text_decoder(broadcast_spec.value, readable)

        def decode_row(row: pa.ListScalar) -> str:
            ids = row.values.drop_null().to_numpy() if row.is_valid else np.zeros(0)
            parts = [
                decoder.feed(ids[start : start + SEGMENT_CHARS].tolist())
                for start in range(0, len(ids), SEGMENT_CHARS)
            ]
            return "".join(parts) + decoder.finish()

        return lambda rows: [pa.array(map(decode_row, rows), pa.string())]

    return with_computed_columns(
        encoded_df, "token_ids", "decoded string", build_transform
    )
