"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. Intermediate results are materialized as
Parquet on shared storage, so executor loss never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.bpe import decode_documents, encode_documents
from kerbflow.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from kerbflow.llm.exact_dedup import drop_exact_copies
from kerbflow.llm.language import fit_language_model, identify_language
from kerbflow.llm.mixing import plan_mix
from kerbflow.llm.queries import SOURCE_WEIGHTS, word_tokenizer_path
from kerbflow.llm.simhash import drop_near_duplicates
from kerbflow.support.scratch import materialize_to_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with a language score below ``MIN_LANGUAGE_SCORE``.

    The language model is trained on the documents' own ``lang`` labels. Unlabeled documents are
    scored like the rest; if there are no labels at all, every document is dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    scored_df = identify_language(docs, fit_language_model(docs))
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id."""
    return drop_exact_copies(docs.select(*DOCUMENT_COLUMNS))


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each SimHash connected component."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) to match the target source weights."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with ``token_ids``, their ``decoded`` text and ``n_tokens``."""
    tokenizer_path = word_tokenizer_path()
    encoded_df = encode_documents(docs.select(*DOCUMENT_COLUMNS), tokenizer_path).drop(
        "text"
    )
    decoded_df = decode_documents(encoded_df, tokenizer_path)
    return decoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_first_copies),
    ("simhash_near_dedup", keep_first_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
