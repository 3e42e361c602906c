"""Corpus tables and the definitions of words, folds and row keys shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources.dataset import get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Any run of ASCII whitespace except a single space, which is by far the most common and needs no change.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def normalize_whitespace() -> Column:
    """Collapse each run of ASCII whitespace in the text to a single space, without trimming."""
    return F.regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " ")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)


def row_key(*extra_cols: Column) -> Column:
    """Build a compact join key for matching results back to rows, even with null or duplicate ids.

    The key depends only on the row's content, so it is stable across task retries.
    """
    # A nullable hash gives the key the same type it has when read back, so joins need no cast.
    text_hash = F.when(F.isnotnull("text"), F.xxhash64(text_or_empty()))
    return F.struct(doc_id(), text_hash.alias("text_tag"), *extra_cols)
