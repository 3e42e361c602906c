"""Near-duplicate detection with SimHash fingerprints.

Documents with identical fingerprints are grouped first. Similar fingerprints are then linked using
pivot distance tables, and each connected component forms one group of near-duplicates.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from kerbflow.llm.arrays import to_bytes_list
from kerbflow.llm.components import find_connected_components
from kerbflow.llm.corpus import row_key, text_or_empty
from kerbflow.llm.frames import replicate_rows, with_computed_columns
from kerbflow.llm.pivots import find_similar_pairs
from kerbflow.support.joins import compute_salt, with_group_aggregates
from kerbflow.support.scratch import materialize_to_parquet
from kerbflow.support.spread import repartition_small_scan

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Number of shingle hashes whose bits are counted in one batch.
SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of a text's XXH64 shingle hashes as a signed long.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated
    as a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    majority = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(simhash, to_bytes_list(texts), repeat(shingle_words)), pa.int64()
            )
        ]

    texts = repartition_small_scan(
        docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    )
    fingerprints = with_computed_columns(
        texts, "text", "fingerprint long", lambda: compute_batch
    )
    return materialize_to_parquet(
        fingerprints.select(
            "key", "fingerprint", compute_salt(fingerprints, "key").alias("salt")
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` row, ``salts`` and component ``root``."""
    first_row = F.min(F.struct(F.isnull("key.doc_id").alias("last"), "key")).alias(
        "first"
    )
    distinct = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            first_row, F.collect_set("salt").alias("salts")
        )
    )
    roots = find_connected_components(find_similar_pairs(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    clustered = distinct.join(roots, "fingerprint", "left")
    return clustered.withColumn("root", F.coalesce("root", "fingerprint"))


def group_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``. Null and
    empty texts have fingerprint 0 and are linked like any other. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all of its ids are null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    aggregates = {"component_id": F.min("first.key.doc_id")}
    clustered = materialize_to_parquet(
        _cluster_fingerprints(fingerprints, max_distance)
    )
    components = with_group_aggregates(
        clustered, ["root"], aggregates, spread_by=["fingerprint"]
    )
    salted_components = components.select(
        "fingerprint", F.explode("salts").alias("salt"), "component_id"
    )
    joined = fingerprints.join(salted_components, ["fingerprint", "salt"])
    return joined.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row with the smallest id from each ``group_near_copies`` component."""
    clustered = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    representatives = clustered.groupBy("root").agg(F.min("first").alias("first"))
    return replicate_rows(
        docs, row_key(), representatives.select("first.key", F.lit(1).alias("copies"))
    )
