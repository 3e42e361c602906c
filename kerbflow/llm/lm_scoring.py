"""Document scoring with a context-mixing language model and a unigram baseline.

A separate online learner makes one pass over each block of training documents. A tree aggregation
with bounded fan-in then sums the learners' counts and averages their mixer weights and correction
maps. That part of the model has a fixed size and is broadcast. The longest context is instead
counted over all training texts in the sharded table of ``context_table``, which grows with the
corpus. The model is frozen for scoring, so scores do not depend on which documents share a task.
"""

from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import (
    to_bytes_list,
    hash_words_128,
    lengths_to_offsets,
    segment_sums,
    iter_batch_slices,
    split_words,
)
from kerbflow.llm.blocks import Blocks, Tally, merge_block_counts
from kerbflow.llm.context_mixing import (
    MAX_CHUNK_BYTES,
    ContextConfig,
    MixingModel,
    OnlineLearner,
)
from kerbflow.llm.context_table import BIT_STATES_QUERY, build_event_request, total_bits
from kerbflow.llm.polls import Fields
from kerbflow.support.scratch import materialize_to_parquet

BLOCK_BYTES = 2**23
# Each learner emits a full model, so it trains on several blocks to amortise that cost.
BLOCKS_PER_LEARNER = 2
# Models are summed in shards of ``PARAMS_PER_SHARD`` parameters, ``FAN_IN`` models at a time.
PARAMS_PER_SHARD = 2**13
FAN_IN = 1024
# Text is tokenised in chunks of this size, which fit in the CPU cache.
SPLIT_BYTES = 2**17
# Additive smoothing applied to each word count in the baseline.
SMOOTHING = 0.5

PARAM_SHARD_SCHEMA = "block long, piece long, numbers array<float>"
SCORE_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, log_uses double, new_kinds long, "
    "total_bits double, bits_per_byte double"
)


def _chunk_texts(block: pa.Table, size: int = MAX_CHUNK_BYTES) -> list[pa.ChunkedArray]:
    texts = block["text"]
    return [
        texts[row_slice]
        for row_slice in iter_batch_slices(pc.binary_length(texts).to_numpy() + 1, size)
    ]


def _build_param_shards(
    block: pa.Scalar, numbers: np.ndarray, params: np.ndarray
) -> pa.Table:
    param_lists = pa.ListArray.from_arrays(
        np.arange(len(params) + 1) * PARAMS_PER_SHARD, params.ravel()
    )
    return pa.table(
        {
            "block": pa.repeat(block, len(params)),
            "piece": numbers,
            "numbers": param_lists,
        }
    )


def _shards_to_matrix(pieces: pa.Table) -> np.ndarray:
    return pc.list_flatten(pieces["numbers"]).to_numpy().reshape(-1, PARAMS_PER_SHARD)


def _sum_param_shards(pieces: pa.Table) -> pa.Table:
    total = (
        _shards_to_matrix(pieces)
        .sum(axis=0, keepdims=True, dtype=float)
        .astype(np.float32)
    )
    return _build_param_shards(
        pieces["block"][0], pieces["piece"].to_numpy()[:1], total
    )


def fit_mixing_model(
    docs: DataFrame, config: ContextConfig, block_bytes: int, longest_table: bool = True
) -> MixingModel:
    """Fit the model on every byte of every text. Return an untrained model if ``docs`` is empty.

    With ``longest_table`` the model can score texts on its own; otherwise it needs their bit states.
    """
    model = MixingModel.untrained(config)
    # Each learner emits a flat vector: its counts, its weights and corrections (both multiplied by
    # the bytes read, for a weighted average), and finally the number of bytes read.
    end_offsets = np.cumsum([part.size for part in model])
    shape = ceil((end_offsets[-1] + 1) / PARAMS_PER_SHARD), PARAMS_PER_SHARD

    def train_block(block: pa.Table) -> pa.Table:
        learner = OnlineLearner(config)
        for texts in _chunk_texts(block):
            learner.read(texts)
        if not longest_table:
            learner.model.counts[-(2**config.table_bits) :] = 0
        params = np.zeros(shape, np.float32)
        np.concatenate(
            [*map(np.ravel, learner.model), [1]],
            out=params.ravel()[: end_offsets[-1] + 1],
        )
        params.ravel()[end_offsets[0] :] *= learner.bytes_read
        nonzero_shards = np.flatnonzero(params.any(axis=1))
        return _build_param_shards(
            block["block"][0], nonzero_shards, params[nonzero_shards]
        )

    blocks = Blocks.of(docs, block_bytes)
    shards_df = blocks.apply(train_block, PARAM_SHARD_SCHEMA)
    num_models = blocks.count
    while num_models > 1:
        num_models = ceil(num_models / FAN_IN)
        grouped = shards_df.withColumn("block", F.col("block") % num_models).groupBy(
            "block", "piece"
        )
        shards_df = grouped.applyInArrow(_sum_param_shards, PARAM_SHARD_SCHEMA)
    merged_shards = shards_df.toArrow()
    if merged_shards.num_rows == 0:
        return model
    params = np.zeros(shape, np.float32)
    params[merged_shards["piece"].to_numpy()] = _shards_to_matrix(merged_shards)
    counts, weights, corrections, (bytes_read, *_) = np.split(
        params.ravel(), end_offsets
    )
    weights = weights.reshape(model.weights.shape) / bytes_read
    return MixingModel(
        counts.reshape(model.counts.shape), weights, corrections / bytes_read
    )


class _BlockTokens:
    """A block's lower-cased words, dictionary-encoded as the token ids in ``numbers``.

    The last vocabulary entry is the end-of-text token.
    """

    def __init__(self, block: pa.Table):
        tokenized = [
            split_words(pc.ascii_lower(texts.cast(pa.string(), safe=False)))
            for texts in _chunk_texts(block, SPLIT_BYTES)
        ]
        self.offsets = lengths_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in tokenized])
        )
        encoded = pa.concat_arrays(
            [words for words, _ in tokenized]
        ).dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self.block = block["block"][0].as_py()
        vocab = [*to_bytes_list(encoded.dictionary), b""]
        is_training = block["training"].to_numpy()
        train_token_ids = self.numbers[np.repeat(is_training, np.diff(self.offsets))]
        token_counts = np.bincount(train_token_ids, minlength=len(vocab))
        token_counts[-1] = is_training.sum()
        # Treat the whole block as one document, and count only occurrences in training texts.
        self.tally = Tally(hash_words_128(vocab), np.full(len(vocab), self.block))
        self.tally.count[self.tally.slot_of] = token_counts

    def figures(self, replies: pa.Table) -> dict[str, np.ndarray]:
        """Return token statistics for each text, using the corpus-wide counts in ``replies``.

        Each distinct training token adds one to ``new_kinds``, on the first row of the first block
        that contains it.
        """
        tally = self.tally.updated(replies)
        offsets = self.offsets
        token_counts = tally.count[tally.slot_of]
        log_counts = np.log10(token_counts + SMOOTHING)
        new_vocab_counts = np.zeros(len(offsets) - 1, np.int64)
        new_vocab_counts[0] = np.count_nonzero(
            tally.count[tally.first_doc == self.block]
        )
        return {
            "n_tokens": np.diff(offsets) + 1,
            "n_known": segment_sums(token_counts[self.numbers] > 0, offsets)
            + (token_counts[-1] > 0),
            "log_uses": segment_sums(log_counts[self.numbers], offsets)
            + log_counts[-1],
            "new_kinds": new_vocab_counts,
        }


def score_documents(
    docs: DataFrame,
    training: Column,
    config: ContextConfig = ContextConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with models trained on the rows where ``training`` is true.

    - ``score``: the mixing model's log10 probability of the text's bytes and end-of-text marker.
      Also reported as ``total_bits`` and as ``bits_per_byte``, where the marker counts as a byte.
    - ``base_score``: the log10 probability of the text's ``n_tokens`` tokens under a smoothed
      unigram model of the ``train_tokens``, with one extra entry for out-of-vocabulary tokens.
      Tokens are the ASCII-lower-cased words plus an end-of-text token; ``n_known`` of them occur
      in the training data.

    A null or empty text consists of the end-of-text marker alone. Duplicate rows are each trained on
    and scored. With no training rows, every input bit costs one bit and ``base_score`` is 0. The
    vocabulary and the longest contexts grow with the corpus, so they are never broadcast: each block
    receives only the entries it needs.
    """
    learner_bytes = BLOCKS_PER_LEARNER * block_bytes
    model = fit_mixing_model(
        docs.filter(training), config, learner_bytes, longest_table=False
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def count_events(block: pa.Table) -> Fields:
        return build_event_request(
            _chunk_texts(block), block["training"].to_numpy(), config
        )

    def score_block(
        block: pa.Table, word_replies: pa.Table, state_replies: pa.Table
    ) -> pa.Table:
        bits = total_bits(
            _chunk_texts(block),
            state_replies,
            MixingModel(*broadcast_model.value),
            config,
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "training": block["training"],
                **_BlockTokens(block).figures(word_replies),
                "total_bits": bits,
                "bits_per_byte": bits
                / (pc.binary_length(block["text"]).to_numpy() + 1),
            }
        )

    blocks = Blocks.of(docs, block_bytes, training.eqNullSafe(True).alias("training"))
    word_counts = merge_block_counts(blocks, lambda block: _BlockTokens(block).tally, 2)
    bit_states = blocks.poll(BIT_STATES_QUERY, count_events)
    scored_df = materialize_to_parquet(
        blocks.apply(score_block, SCORE_SCHEMA, word_counts, bit_states)
    )
    train_tokens, vocab_size = scored_df.selectExpr(
        "zeroifnull(sum(n_tokens) FILTER (WHERE training))",
        "zeroifnull(sum(new_kinds))",
    ).first()
    log_normalizer = log10(train_tokens + SMOOTHING * (vocab_size + 1))
    score_columns = {
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": F.least(
            F.col("log_uses") - F.col("n_tokens") * log_normalizer, F.lit(0.0)
        ),
        "score": -F.col("total_bits") * log10(2),
    }
    return scored_df.withColumns(score_columns).drop(
        "training", "log_uses", "new_kinds"
    )
