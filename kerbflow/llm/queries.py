"""Predefined queries that run the corpus operators on a directory of tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.bpe import decode_documents, encode_documents
from kerbflow.llm.corpus import normalize_whitespace, in_fold, read_corpus_table
from kerbflow.llm.exact_dedup import group_exact_duplicates
from kerbflow.llm.language import fit_language_model, identify_language
from kerbflow.llm.lm_scoring import score_documents
from kerbflow.llm.mixing import plan_mix
from kerbflow.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from kerbflow.llm.simhash import group_near_copies
from kerbflow.llm.substring_dedup import remove_repeated_word_runs
from kerbflow.llm.suffix_dedup import remove_repeated_bytes
from kerbflow.llm.vector_search import quantize_embeddings, search_top_k
from kerbflow.support.scratch import materialize_to_parquet

QUALITY_SCORE_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def word_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the word-level BPE file path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    held_out = in_fold(0, 5)
    statistics = compute_document_statistics(
        read_corpus_table(spark, data_dir, "documents")
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(statistics, fit_quality_model(statistics, labels))
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences found in an earlier document and report per-document results."""
    deduplicated = remove_repeated_word_runs(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and report per-document results."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_length=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = word_tokenizer_path(tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_documents(
        encode_documents(docs, tokenizer_path).drop("text"), tokenizer_path
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest of its normalized text."""
    digest = F.sha2(normalize_whitespace(), 256).alias("text_sha256")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", digest
    )
    return group_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DEDUP_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM spaced
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    held_out = in_fold(2, 4)
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = group_near_copies(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by integer inner product."""
    vectors = materialize_to_parquet(
        quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    )
    return search_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id,
       score
FROM scored
QUALIFY rank <= 5
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out one of five folds from training."""
    held_out = in_fold(1, 5)
    scored = score_documents(
        read_corpus_table(spark, data_dir, "documents"), training=~held_out
    )
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    return scored.select("doc_id", held_out.alias("held_out"), *metric_columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix over three epochs."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()
