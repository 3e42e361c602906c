"""Document quality scoring with regularised quadratic discriminant analysis (QDA).

Each text is reduced to a few features, transformed to be roughly normal. Good and bad documents
are each modelled as one Gaussian. Separate covariances let the decision boundary enclose the
tight cluster of good documents even though bad documents deviate from it in all directions.
"""

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import asin, log1p, sqrt
from string import ascii_letters, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import to_bytes_list
from kerbflow.llm.corpus import doc_id, text_or_empty
from kerbflow.llm.frames import with_computed_columns
from kerbflow.support.scratch import materialize_to_parquet
from kerbflow.support.spread import repartition_small_scan

SENTENCE_PUNCTUATION = ".,"
# Each class yields one byte-proportion feature. The first also includes all non-ASCII bytes.
BYTE_CLASSES = (
    ascii_letters.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    SENTENCE_PUNCTUATION.encode(),
    "".join(char for char in punctuation if char not in SENTENCE_PUNCTUATION).encode(),
)
# Words of these lengths are mostly function words in any space-delimited language.
FUNCTION_WORD_LENGTHS = (2, 3)


def _arcsine_proportion(count: int, total: int) -> float:
    """Apply the arcsine square root transform to stabilise a proportion's variance near 0 and 1."""
    return asin(sqrt(min(count / total, 1.0))) if total else 0.0


def text_statistics(text: bytes) -> list[float]:
    """Return transformed size, character, word and repetition features; zeros for empty text."""
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    num_trigrams = max(len(words) - 2, 0)
    return [
        log1p(len(words)),
        log1p(len(text) / max(len(words), 1)),
        log1p(len(words) / max(len(lines), 1)),
        *(
            _arcsine_proportion(
                len(text) - len(text.translate(None, byte_class)), len(text)
            )
            for byte_class in BYTE_CLASSES
        ),
        _arcsine_proportion(
            sum(length_counts[length] for length in FUNCTION_WORD_LENGTHS), len(words)
        ),
        _arcsine_proportion(len(word_counts), len(words)),
        _arcsine_proportion(max(word_counts.values(), default=0), len(words)),
        _arcsine_proportion(
            num_trigrams - len(set(zip(words, words[1:], words[2:]))), num_trigrams
        ),
        _arcsine_proportion(len(lines) - len(set(lines)), len(lines)),
        _arcsine_proportion(len(zlib.compress(text, 1)), len(text)),
    ]


NUM_STATISTICS = len(text_statistics(b""))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` per row, materialized so texts are read only once."""

    def compute_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(map(text_statistics, to_bytes_list(texts)), pa.list_(pa.float64()))
        ]

    texts = repartition_small_scan(docs.select(doc_id(), text_or_empty().alias("text")))
    statistics_df = with_computed_columns(
        texts, "text", "statistics array<double>", lambda: compute_batch
    )
    return materialize_to_parquet(statistics_df.drop("text"))


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution, stored as its mean and inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian, factorising the covariance once for reuse across all documents."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each feature row, up to a dimension-dependent constant."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of a good document, plus the (bad, good) Gaussians if both were observed."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def _compute_class_moments(
    examples: DataFrame,
) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Return the count, mean and covariance for each label, using map-side partial sums."""
    cells = list(combinations_with_replacement(range(NUM_STATISTICS + 1), 2))
    products = ", ".join(f"point[{row}] * point[{column}]" for row, column in cells)
    sums = (
        examples.select("quality", F.array_prepend("statistics", 1.0).alias("point"))
        .selectExpr("quality", f"posexplode(array({products})) AS (cell, product)")
        .groupBy("quality", "cell")
        .sum("product")
    )
    gram_matrices: dict[int, np.ndarray] = {}
    for label, cell, total in sums.collect():
        gram = gram_matrices.setdefault(
            label, np.zeros((NUM_STATISTICS + 1, NUM_STATISTICS + 1))
        )
        gram[cells[cell]] = gram[cells[cell][::-1]] = total
    moments = {}
    for label, gram in gram_matrices.items():
        count = int(gram[0, 0])
        mean = gram[0, 1:] / gram[0, 0]
        moments[label] = count, mean, gram[1:, 1:] / count - np.outer(mean, mean)
    return moments


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.05,
    least_variance: float = 1e-4,
) -> QualityModel:
    """Fit the model on all documents with a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance and by
    ``shrinkage`` towards its diagonal; ``least_variance`` keeps it invertible even for one example.
    Other labels and null ids are ignored. Duplicate labels count once, and a document with both
    labels counts in both classes. If either class is missing, only the smoothed prior is used.
    """
    valid_labels = labels.select(doc_id(), F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    moments = _compute_class_moments(statistics.join(valid_labels.distinct(), "doc_id"))
    bad_count, good_count = (
        moments[label][0] if label in moments else 0 for label in (0, 1)
    )
    prior_log_odds = log1p(good_count) - log1p(bad_count)
    if len(moments) < 2:
        return QualityModel(prior_log_odds, None)
    pooled_cov = sum(count * cov for count, _, cov in moments.values()) / (
        bad_count + good_count
    )

    def build_regularised_gaussian(label: int) -> Gaussian:
        _, mean, class_cov = moments[label]
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        diagonal = np.diag(shrinkage * np.diag(blended_cov) + least_variance)
        return Gaussian.of(mean, (1 - shrinkage) * blended_cov + diagonal)

    return QualityModel(
        prior_log_odds, (build_regularised_gaussian(0), build_regularised_gaussian(1))
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column ranging from 0 to 1. Empty texts are scored like any other."""

    def score_batch(features: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                model.probability(
                    features.flatten().to_numpy().reshape(-1, NUM_STATISTICS)
                )
            )
        ]

    return with_computed_columns(
        statistics, "statistics", "score double", lambda: score_batch
    )
