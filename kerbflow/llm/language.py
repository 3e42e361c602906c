"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as TF-IDF vectors of hashed n-grams. Document frequencies are counted over all
training documents. The weights are fitted on a bounded sample with follow-the-regularised-leader
(FTRL; McMahan et al., 2013), whose elastic-net penalty leaves most at exactly zero. Part of the
sample is held out to calibrate the predicted probabilities by temperature scaling.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import lengths_to_offsets, runs, segment_sums, to_str_list
from kerbflow.llm.corpus import text_or_empty
from kerbflow.llm.frames import BatchTransform, with_computed_columns
from kerbflow.support.joins import with_group_aggregates
from kerbflow.support.ranking import top_n_per_group
from kerbflow.support.scratch import materialize_to_parquet
from kerbflow.support.spread import repartition_small_scan

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
# An odd number close to 2**32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = 0x9E3779B1
# Every fifth sampled document of each language is held out for calibration.
CALIBRATION_STRIDE = 5
TEMPERATURE_GRID = np.geomspace(0.05, 20, 121)

# A text's feature indices, feature values and language label index.
Example = tuple[np.ndarray, np.ndarray, int]


class CsrMatrix(NamedTuple):
    """A compressed sparse row matrix, where row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        columns = [
            segment_sums(self.values * w[self.features], self.offsets)
            for w in weights.T
        ]
        return np.stack(columns, axis=1)


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has a row per ``active`` feature and a column per language."""

    languages: list[str]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float


def count_ngrams(texts: list[str]) -> CsrMatrix:
    """Count the hashed n-grams in each text, lower-cased and padded with a space at both ends."""
    padded = [f" {text.lower()} " for text in texts]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    key_dtype = np.min_scalar_type(len(texts) * NUM_FEATURES)
    row_keys = np.repeat(
        np.arange(len(texts), dtype=key_dtype) << FEATURE_BITS, lengths
    )
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for char_offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[char_offset:]
        ) * HASH_MULTIPLIER
        within_text = row_keys[char_offset:] == row_keys[: len(hashes)]
        keys.append(
            (row_keys[char_offset:] | hashes >> (32 - FEATURE_BITS))[within_text]
        )
    keys = np.sort(np.concatenate(keys))
    starts, counts = runs(keys)
    keys = keys[starts].astype(np.int64)
    offsets = lengths_to_offsets(
        np.bincount(keys >> FEATURE_BITS, minlength=len(texts))
    )
    return CsrMatrix(offsets, keys % NUM_FEATURES, counts)


def tf_idf(counts: CsrMatrix, idf: np.ndarray) -> CsrMatrix:
    """Return L2-normalised TF-IDF vectors, using logarithmic term frequencies."""
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(segment_sums(values**2, counts.offsets))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _with_ngrams(examples_df: DataFrame) -> DataFrame:
    def extract_ngrams(texts: pa.Array) -> list[pa.Array]:
        offsets, *columns = count_ngrams(to_str_list(texts))
        return [
            pa.ListArray.from_arrays(offsets, column.astype(np.int32))
            for column in columns
        ]

    return with_computed_columns(
        examples_df,
        "text",
        "features array<int>, counts array<int>",
        lambda: extract_ngrams,
    )


def _compute_idf(examples_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. A sentinel feature added to every document gives the document count."""
    features = F.explode(F.array_append("features", NUM_FEATURES)).alias("feature")
    features_df = _with_ngrams(
        repartition_small_scan(examples_df.select("text"))
    ).select(features)
    feature_counts = features_df.groupBy("feature").count().toArrow()
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[feature_counts["feature"].to_numpy()] = feature_counts["count"].to_numpy()
    return 1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))


def _sample_balanced(examples_df: DataFrame, max_rows: int) -> pa.Table:
    """Return the n-grams of up to ``max_rows`` distinct examples, sampled round-robin by language.

    Each language is first downsampled to about twice its quota, to avoid ranking a large one in full.
    """
    hashed_df = examples_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("lang", "text"), 1)
    )
    distinct_df = materialize_to_parquet(hashed_df.select("lang", "draw").distinct())
    quota = max_rows / max(distinct_df.select("lang").distinct().count(), 1) + 1
    counted_df = with_group_aggregates(
        distinct_df, ["lang"], {"texts": F.count("*")}, spread_by=["draw"]
    )
    candidates_df = counted_df.filter(
        F.col("draw") / 2.0**63 * F.col("texts") <= 2 * quota
    )
    selected_df = (
        top_n_per_group(candidates_df, ["lang"], ["draw"], max_rows)
        .orderBy("position", "draw")
        .limit(max_rows)
    )
    sample_df = hashed_df.join(
        F.broadcast(selected_df), ["lang", "draw"]
    ).dropDuplicates(["lang", "draw"])
    return _with_ngrams(sample_df).drop("text").toArrow()


def _fit_ftrl(
    examples: list[Example], shape: tuple[int, int], settings: FtrlSettings
) -> np.ndarray:
    """Fit softmax regression weights with FTRL, updating after each example."""
    linear_terms = np.zeros(shape)
    squared_grads = np.zeros(shape)

    def compute_weights(features: np.ndarray | slice) -> np.ndarray:
        thresholded = (
            np.clip(linear_terms[features], -settings.l1, settings.l1)
            - linear_terms[features]
        )
        return thresholded / (
            (settings.beta + np.sqrt(squared_grads[features])) / settings.alpha
            + settings.l2
        )

    for features, values, label in examples * settings.epochs:
        weights = compute_weights(features)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        old_squared = squared_grads[features]
        squared_grads[features] = new_squared = old_squared + gradient**2
        linear_terms[features] += (
            gradient
            - weights * (np.sqrt(new_squared) - np.sqrt(old_squared)) / settings.alpha
        )
    return compute_weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out examples.

    Labels are smoothed by one pseudo-example, so that a model with no errors is not overconfident.
    A weak prior keeps the temperature near 1 with only a few examples, and at 1 with none.
    """
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )

    def loss(temperature: float) -> float:
        return (
            np.log(temperature) ** 2
            - (targets * _log_softmax(logits / temperature)).sum()
        )

    return float(min(TEMPERATURE_GRID, key=loss))


def fit_language_model(
    docs: DataFrame, sample_rows: int = 4000, settings: FtrlSettings = FtrlSettings()
) -> LanguageModel:
    """Fit the classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    ``sample_rows`` limits the examples collected to the driver to fit the weights. They are sampled
    by content hash, so the model does not depend on partitioning and duplicates are sampled once.
    """
    examples_df = docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    examples_df = examples_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(examples_df)
    sample = _sample_balanced(examples_df, sample_rows)
    if sample.num_rows == 0:
        return LanguageModel([], idf, np.zeros(0, int), np.zeros((0, 0)), 1.0)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    seen_features = np.sort(pc.unique(pc.list_flatten(sample["features"])).to_numpy())

    def build_example(row: int) -> Example:
        features, counts = (
            sample[name][row].values.to_numpy() for name in ("features", "counts")
        )
        values = tf_idf(
            CsrMatrix(np.array([0, len(counts)]), features, counts), idf
        ).values
        return (
            seen_features.searchsorted(features).astype(np.int32),
            values.astype(np.float32),
            labels[row],
        )

    shuffled_rows = np.argsort(sample["draw"].to_numpy())
    is_holdout = sample["position"].to_numpy()[shuffled_rows] % CALIBRATION_STRIDE == 0
    train_rows = shuffled_rows[~is_holdout]
    holdout_rows = shuffled_rows[is_holdout]
    shape = len(seen_features), len(languages)
    weights = _fit_ftrl([*map(build_example, train_rows)], shape, settings)
    logits = [
        values @ weights[features]
        for features, values, _ in map(build_example, holdout_rows)
    ]
    temperature = fit_temperature(
        np.reshape(logits, (-1, len(languages))), labels[holdout_rows]
    )
    is_active = weights.any(axis=1)
    return LanguageModel(
        languages.tolist(),
        idf,
        seen_features[is_active],
        weights[is_active],
        temperature,
    )


def _make_predictor(model: LanguageModel) -> BatchTransform:
    # All inactive features map to a single trailing row of zeros.
    feature_to_row = np.full(NUM_FEATURES, len(model.active))
    feature_to_row[model.active] = np.arange(len(model.active))
    weights = np.asfortranarray(
        np.vstack([model.weights, np.zeros(len(model.languages))])
    )

    def predict(column: pa.Array) -> list[pa.Array]:
        texts = to_str_list(column)
        vectors = tf_idf(count_ngrams(texts), model.idf)
        logits = vectors._replace(features=feature_to_row[vectors.features]).times(
            weights
        )
        scores = np.exp(_log_softmax(logits / model.temperature).max(axis=1))
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.where(has_letter, logits.argmax(axis=1), len(model.languages))
        return [
            pa.array([*model.languages, UNDETERMINED]).take(predictions),
            pa.array(scores * has_letter),
        ]

    return predict


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's most likely language, ``lang_pred``, and its probability, ``score``.

    They are ``und`` and 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the first language in code point order.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    texts_df = repartition_small_scan(
        docs.withColumn("text", F.col("text").cast("string"))
    )
    return with_computed_columns(
        texts_df,
        "text",
        "lang_pred string, score double",
        lambda: _make_predictor(model),
    )
