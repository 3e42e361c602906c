"""Tests for the quality and language classifiers, using held-out accuracy and reference formulas."""

import random

import numpy as np
import pytest

from kerbflow.llm import language, quality
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

# Synthetic corruptions that produce low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " ### "),
    lambda text: text[:20] * 40,
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def statistics(spark):
    """Compute statistics for the edge cases and documents 100-699 (every fourth is corrupted)."""
    rng = random.Random(1)
    rows = make_edge_case_texts()
    for doc_id in range(100, 700):
        text = generate_text(rng, rng.randint(40, 400), rng.choice(["north", "south"]))
        rows.append(
            (doc_id, text if doc_id % 4 else rng.choice(TEXT_CORRUPTIONS)(text))
        )
    return quality.compute_document_statistics(
        with_conflicting_columns(make_texts_df(spark, rows))
    )


def test_quality_model_classifies_held_out_documents_and_scores_edge_cases(
    spark, statistics
):
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 500)]
    labels_df = make_labels_df(
        spark, train_labels + train_labels[:50] + [(None, 1), (500, None), (504, 7)]
    )
    model = quality.fit_quality_model(statistics, labels_df)
    rows = quality.score_quality(statistics, model).collect()
    assert len(rows) == 600 + len(make_edge_case_texts()) and all(
        0 <= row.score <= 1 for row in rows
    )
    held_out = [row for row in rows if row.doc_id in range(500, 700)]
    assert sum((row.score >= 0.3) == (row.doc_id % 4 > 0) for row in held_out) >= 196


def test_quality_scores_match_regularized_gaussian_posteriors(spark, statistics):
    rows = statistics.filter("doc_id BETWEEN 100 AND 699").collect()
    features = np.array([row.statistics for row in rows])
    is_good = np.array([row.doc_id % 3 > 0 for row in rows])
    labels_df = make_labels_df(
        spark, [(row.doc_id, int(label)) for row, label in zip(rows, is_good)]
    )
    model = quality.fit_quality_model(
        statistics, labels_df, 0.2, 0.3, least_variance=0.01
    )

    classes = features[~is_good], features[is_good]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in classes
    ) / len(features)
    joint_probs = []
    for samples in classes:
        blended_cov = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        shrunk_cov = 0.7 * blended_cov + np.diag(0.3 * np.diag(blended_cov) + 0.01)
        centered = features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,ji->i", centered, np.linalg.solve(shrunk_cov, centered.T)
        )
        joint_probs.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    np.testing.assert_allclose(
        model.probability(features), joint_probs[1] / sum(joint_probs), atol=1e-8
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(101, 1), (102, 1)], 0.75)])
def test_quality_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, statistics, labels, score
):
    model = quality.fit_quality_model(statistics, make_labels_df(spark, labels))
    (row,) = (
        quality.score_quality(statistics, model).select("score").distinct().collect()
    )
    assert row.score == pytest.approx(score)


def make_multilingual_rows(seed: int, count: int, num_words: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=count)
    return [
        (n, generate_text(rng, num_words, lang), lang, "web")
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        (1, None, "void", None),
        (2, "12 34", "digits", None),
        (3, "text", None, None),
    ]
    return with_conflicting_columns(
        make_documents_df(spark, make_multilingual_rows(1, 600, 30) + invalid_rows)
    )


@pytest.fixture(scope="module")
def model(training):
    return language.fit_language_model(training, sample_rows=150)


def test_language_model_is_sparse_and_classifies_held_out_texts(spark, model):
    assert model.languages == sorted(SYLLABLES)
    assert 0 < np.count_nonzero(model.weights) < 3 * (model.idf < model.idf.max()).sum()
    rows = language.identify_language(
        make_documents_df(spark, make_multilingual_rows(2, 200, 12)), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score < 1 for row in rows)


def test_language_model_is_independent_of_partitioning_and_idf_uses_full_corpus(
    training, model
):
    refit_model = language.fit_language_model(training.repartition(3), sample_rows=150)
    assert (
        refit_model.weights == model.weights
    ).all() and refit_model.temperature == model.temperature
    assert model.idf.max() == pytest.approx(1 + np.log(601))


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        make_texts_df(spark, [*make_edge_case_texts(), (13, "1 + 2 🙂"), (14, "ß")])
    )
    rows = language.identify_language(docs_df, model).collect()
    assert len(rows) == len(make_edge_case_texts()) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(1, 0), (2, 0), (3, 0), (13, 0)}


@pytest.mark.parametrize(
    "lang, expected", [(None, ("und", 0)), ("north", ("north", 1))]
)
def test_language_model_handles_zero_or_one_language(spark, lang, expected):
    docs_df = make_documents_df(spark, [(1, "skjor", lang, None)])
    result_df = language.identify_language(
        docs_df, language.fit_language_model(docs_df)
    )
    assert result_df.select("lang_pred", "score").collect() == [expected]


def test_ngrams_are_counted_within_each_text():
    single = language.count_ngrams(["AbAb"])
    batch = language.count_ngrams(["", "abab", "x"])
    text_slice = slice(*batch.offsets[1:3])
    assert batch.features[text_slice].tolist() == single.features.tolist()
    assert sorted(batch.values[text_slice]) == [1] * 7 + [2] * 4


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    margins = rng.normal(size=(5000, 3))
    labels = (margins + rng.gumbel(size=margins.shape)).argmax(axis=1)
    assert language.fit_temperature(4 * margins, labels) == pytest.approx(4, rel=0.1)


def test_single_misclassified_example_does_not_inflate_temperature():
    assert language.fit_temperature(np.array([[2.0, 0, 0, 0]]), np.array([1])) < 2
