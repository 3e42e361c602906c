"""Tests for the built-in corpus queries and the pipeline, on sample data and empty tables."""

import random
from collections import Counter
from functools import partial
from hashlib import sha256
from zlib import crc32

import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbflow.llm import queries
from kerbflow.llm.corpus import DOCUMENT_COLUMNS
from kerbflow.llm.simhash import simhash
from kerbflow.support.scratch import materialize_to_parquet
from kerbflow.support.session import run_concurrently
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns

TABLES = ("documents", "labels", "embeddings")
EXPECTED_SCHEMAS = {
    corpus_pipeline.run: "doc_id:bigint,lang:string,source:string,n_chars:bigint,token_ids:array",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.repeated_word_runs: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.repeated_byte_spans: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    queries.token_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:",
    queries.exact_copies: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.near_copies: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
}
REFERENCE_SQL = {
    queries.repeated_word_runs: queries.SUBSTRING_DEDUP_SQL,
    queries.exact_copies: queries.EXACT_DEDUP_SQL,
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
}


def run_all_queries(spark, data_dir: str) -> dict:
    def run_query(query):
        return materialize_to_parquet(query(spark, data_dir))

    return dict(
        zip(
            EXPECTED_SCHEMAS,
            run_concurrently(
                spark, *(partial(run_query, query) for query in EXPECTED_SCHEMAS)
            ),
        )
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def beside_texts(results, sample_dir):
    """Return a helper that joins a query result to the documents, asserting one row per document."""
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")

    def join_documents(query) -> pd.DataFrame:
        result_pdf = results[query].drop("source").toPandas()
        assert sorted(result_pdf["doc_id"]) == sorted(docs_pdf["doc_id"])
        return result_pdf.merge(docs_pdf, on="doc_id")

    return join_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.word_tokenizer_path())


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_output_schema(results, query):
    assert (
        results[query]
        .schema.simpleString()
        .startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(results, sample_dir, query):
    expected = (
        connect_duckdb(sample_dir, TABLES).execute(REFERENCE_SQL[query]).fetchall()
    )
    assert_same_rows(results[query].collect(), expected)


def test_empty_tables_return_empty_results(spark, sample_dir, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert [df.count() for df in run_all_queries(spark, str(tmp_path)).values()] == [
        0
    ] * len(EXPECTED_SCHEMAS)


@pytest.mark.parametrize(
    "query, fold, folds",
    [
        (queries.quality_scores, 0, 5),
        (queries.document_languages, 2, 4),
        (queries.language_model_scores, 1, 5),
    ],
)
def test_folds_are_assigned_by_doc_id_hash(beside_texts, query, fold, folds):
    for row in beside_texts(query).itertuples():
        assert row.held_out == (crc32(str(row.doc_id).encode()) % folds == fold)


def test_quality_classifier_holdout_recall(beside_texts, sample_dir):
    holdout = beside_texts(queries.quality_scores).query("held_out")
    holdout = holdout.merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet"), on="doc_id"
    )
    assert (holdout["predicted"] == holdout["quality"]).groupby(
        holdout["quality"]
    ).mean().min() > 0.9


def test_language_classifier_holdout_accuracy(beside_texts):
    holdout = beside_texts(queries.document_languages).query("held_out")
    assert (holdout["lang_pred"] == holdout["lang"]).mean() > 0.98


def test_holdout_bits_per_byte_is_low_and_low_quality_text_scores_worse(
    beside_texts, sample_dir
):
    holdout = beside_texts(queries.language_model_scores).query("held_out")
    holdout = holdout.merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet"), on="doc_id"
    )
    bad_score, good_score = (
        (holdout["score"] / holdout["n_tokens"]).groupby(holdout["quality"]).median()
    )
    assert holdout["bits_per_byte"].median() < 2.5 and bad_score < good_score


def test_token_digests_match_tokenizers_library(beside_texts, tokenizer):
    for row in beside_texts(queries.token_round_trip).itertuples():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [sha256(text.encode()).hexdigest() for text in texts]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_fingerprints_are_sixteen_hex_digits(beside_texts):
    for row in beside_texts(queries.near_copies).itertuples():
        assert row.fingerprint == f"{simhash(row.text.encode()) % 2**64:016x}"


def test_pipeline_samples_only_deduplicated_documents_and_preserves_their_total_size(
    results, beside_texts
):
    components = beside_texts(queries.near_copies).set_index("doc_id")
    sampled = components.loc[
        results[corpus_pipeline.run].select("doc_id").toPandas()["doc_id"]
    ]
    deduplicated = components[components.index == components["component_id"]]
    assert (
        set(sampled.index) <= set(deduplicated.index)
        and sampled.index.value_counts().max() <= 3
    )
    assert sampled["n_chars"].sum() == pytest.approx(
        deduplicated["n_chars"].sum(), rel=0.05
    )


def test_each_stage_processes_previous_stage_output(spark, tokenizer):
    rng = random.Random(1)
    langs = ["north", "south"] * 20
    clean = [
        (n, generate_text(rng, 50, lang), lang, "ab"[n // 20])
        for n, lang in enumerate(langs)
    ]
    clean += [(None, generate_text(rng, 50), None, None)]
    non_alphabetic = [
        (50, None, "north", "a"),
        (51, "", None, "a"),
        (52, "1 2 3 !", "south", "b"),
    ]
    exact_dups = [clean[0], (60, clean[1][1].replace(" ", "\t "), "south", "b")]
    near_dups = [(70, f" {clean[2][1].capitalize()}", "north", "b")]

    docs_df = make_documents_df(spark, clean + non_alphabetic + exact_dups + near_dups)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_to_parquet(
            stage(spark, with_conflicting_columns(docs_df), "")
        )
        outputs.append(docs_df)
    assert all(tuple(output.columns) == DOCUMENT_COLUMNS for output in outputs[:-1])
    for output, expected in zip(
        outputs, [clean + exact_dups + near_dups, clean + near_dups, clean]
    ):
        assert_same_rows(output.drop("n_chars").collect(), expected)
    sampled = outputs[3].collect()
    tokens = outputs[4].select("doc_id", "token_ids").collect()
    assert Counter(row.source for row in sampled) == {"a": 27, "b": 11, None: 3}
    assert_same_rows(
        tokens, [(row.doc_id, tokenizer.encode(row.text).ids) for row in sampled]
    )
