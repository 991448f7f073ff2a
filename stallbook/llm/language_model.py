"""Train a maximum-entropy language model on a full corpus and score texts with it.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
The vocabulary is unbounded and stays in a DataFrame. Only the most frequent words and the
fixed-size weights are broadcast, which keeps hot keys out of joins. Very long words are replaced
by their digest, so the broadcast size is also bounded in bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from stallbook.llm import maxent
from stallbook.llm.corpus import sanitize_text
from stallbook.llm.flat import (
    RaggedArray,
    iter_row_chunks,
    split_words,
    iter_text_chunks,
)
from stallbook.llm.runtime import prepare, materialize_to_scratch

END_TOKEN = ""
MAX_WORD_BYTES = 80
SMOOTHING = 0.1
NUM_OOV_CLASSES = maxent.LEAVES - maxent.FREQUENT_WORD_CLASSES * maxent.WIDTH

TOKENS_PER_TASK = 3_000_000
SUM_BLOCKS = 64
SUM_FAN_IN = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each of the `steps` uses a disjoint mini-batch of documents."""

    steps: int = 4
    learning_rate: float = 0.5
    damping: float = 10.0
    hash_bits: int = 14
    broadcast_words: int = 2**18


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent words and their counts, in descending order of count."""

    words: pa.Array
    counts: np.ndarray

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's frequency rank, or -1 if it is not in this list."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `rare_words` holds `word` and `count` for every word not in `frequent`."""

    weights: maxent.Model
    frequent: FrequentWords
    rare_words: DataFrame
    n_tokens: int
    n_distinct: int


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Hash words over `MAX_WORD_BYTES`. A leading space distinguishes digests from real words."""
    too_long = pc.greater(pc.binary_length(words), MAX_WORD_BYTES)
    digests = [
        f" {sha256(word.as_buffer()).hexdigest()}" for word in words.filter(too_long)
    ]
    return (
        pc.replace_with_mask(words, too_long, pa.array(digests)) if digests else words
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the batch's vocabulary and each text encoded as indices into it."""
    words, texts = split_words(pc.ascii_lower(texts))
    token_ids = np.insert(texts.values, texts.offsets[1:], len(words))
    vocabulary = pa.concat_arrays(
        [_hash_long_words(words.cast(pa.string())), pa.array([END_TOKEN])]
    )
    return vocabulary, RaggedArray.of_sizes(token_ids, texts.sizes + 1)


def _build_model_input(
    words: pa.Array, ranks: np.ndarray, token_ids: RaggedArray
) -> maxent.Tokens:
    leaves = maxent.assign_leaves(words, ranks)
    contexts = maxent.hash_contexts(ranks, leaves)
    return maxent.Tokens(
        leaves[token_ids.values],
        RaggedArray(contexts[token_ids.values], token_ids.offsets),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_row_chunks(batches):
        words, token_ids = _tokenize(chunk["text"])
        yield pa.record_batch({"word": words, "count": np.bincount(token_ids.values)})


def _tree_sum(partial_sums: DataFrame, n_tasks: int) -> np.ndarray:
    """Sum `values` per `block` across tasks, using tree aggregation with bounded fan-in."""

    def sum_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(value.as_buffer(), np.float32) for value in group["values"]
        )
        return pa.table(
            {"block": [key[0]], "task": [key[1]], "values": [total.tobytes()]}
        )

    while n_tasks > 1:
        n_tasks = ceil(n_tasks / SUM_FAN_IN)
        groups = partial_sums.withColumn("task", col("task") % n_tasks).groupBy(
            "block", "task"
        )
        partial_sums = groups.applyInArrow(
            sum_group, "block int, task int, values binary"
        )
    blocks = sorted(partial_sums.select("block", "values").collect())
    return np.concatenate([np.frombuffer(values, np.float32) for _, values in blocks])


def _compute_gradient_counts(
    texts: DataFrame, weights: maxent.Model, frequent: FrequentWords, n_tasks: int
) -> np.ndarray:
    """Compute the observed and expected feature counts over all `texts`."""
    model_broadcast = texts.sparkSession.sparkContext.broadcast((weights, frequent))

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent_words = model_broadcast.value
        counts = model.empty_counts()
        for chunk in iter_row_chunks(batches):
            words, token_ids = _tokenize(chunk["text"])
            model.add_counts(
                _build_model_input(words, frequent_words.ranks(words), token_ids),
                *counts,
            )
        blocks = [
            block.tobytes()
            for block in counts.astype(np.float32).reshape(SUM_BLOCKS, -1)
        ]
        yield pa.record_batch(
            {"block": np.arange(SUM_BLOCKS, dtype=np.int32), "values": blocks}
        )

    # Each task emits a full gradient, so coalesce partitions to amortise that cost.
    partial_sums = texts.coalesce(n_tasks).mapInArrow(
        count_features, "block int, values binary"
    )
    total = _tree_sum(partial_sums.withColumn("task", spark_partition_id()), n_tasks)
    model_broadcast.destroy()
    return total.reshape(weights.empty_counts().shape)


def _split_vocabulary(
    vocabulary: DataFrame, limit: int
) -> tuple[FrequentWords, DataFrame]:
    """Return up to `limit` of the most frequent words and a DataFrame of the remaining words."""
    frequency_bin = floor(4 * log2("count"))
    cumulative_words, min_bin = 0, np.inf
    for bin_id, n_words in sorted(
        vocabulary.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words > limit:
            break
        min_bin = bin_id
    top_words = vocabulary.where(frequency_bin >= min_bin).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    frequent = FrequentWords(
        top_words["word"].combine_chunks(), top_words["count"].to_numpy()
    )
    return frequent, vocabulary.where(frequency_bin < min_bin)


def fit(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train on every token in `docs`, using one pass for counts and one for gradients.

    Null or empty texts contribute only the end token, and duplicate rows are counted each time.
    Empty input produces a model in which every token is out of vocabulary (OOV).
    """
    prepare(docs.sparkSession)
    step_col = pmod(xxhash64("doc_id"), lit(config.steps))
    texts = docs.select(sanitize_text().alias("text"), step_col.alias("step"))
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word string, count long"
    )
    vocabulary = materialize_to_scratch(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    frequent, rare_words = _split_vocabulary(vocabulary, config.broadcast_words)
    top_words = FrequentWords(
        pa.concat_arrays([frequent.words[: maxent.LEAVES]]), np.empty(0)
    )

    @arrow_udf("long")
    def leaf_udf(words: pa.Array) -> pa.Array:
        return pa.array(maxent.assign_leaves(words, top_words.ranks(words)))

    token_counts, distinct_counts = np.zeros((2, maxent.LEAVES), np.int64)
    by_leaf = vocabulary.select(leaf_udf("word").alias("leaf"), "count").groupBy("leaf")
    for leaf_id, *totals in by_leaf.agg(F.sum("count"), count("*")).collect():
        token_counts[leaf_id], distinct_counts[leaf_id] = totals
    is_oov_leaf = np.arange(maxent.LEAVES) >= maxent.LEAVES - NUM_OOV_CLASSES
    weights = maxent.Model.untrained(
        token_counts + SMOOTHING * (distinct_counts + is_oov_leaf), config.hash_bits
    )

    n_tasks = ceil(token_counts.sum() / config.steps / TOKENS_PER_TASK)
    curvature = config.damping
    for step in range(config.steps if n_tasks else 0):
        batch = texts.where(col("step") == step).select("text")
        observed, expected = _compute_gradient_counts(batch, weights, frequent, n_tasks)
        # Scale by accumulated counts so that rare and frequent features get similar step sizes.
        curvature = curvature + (observed + expected) / 2
        weights = weights.moved(
            config.learning_rate * (observed - expected) / curvature
        )
    return LanguageModel(
        weights,
        frequent,
        rare_words,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def _score_batch(
    texts: pa.Array, weights: maxent.Model, frequent: FrequentWords
) -> pa.Array:
    """Compute each text's partial scores and list its rare words for a later count lookup."""
    words, token_ids = _tokenize(texts)
    ranks = frequent.ranks(words)
    text_indices = token_ids.owners()
    count_gains = np.log10(np.append(frequent.counts, 0) / SMOOTHING + 1)[ranks]
    history_gains = weights.log10_gains(_build_model_input(words, ranks, token_ids))
    rare_ids = token_ids.where(ranks[token_ids.values] < 0)
    fields = {
        "n_tokens": token_ids.sizes,
        "count_gain": np.bincount(text_indices, count_gains[token_ids.values]),
        "history_gain": np.bincount(text_indices, history_gains),
        "rare": pa.ListArray.from_arrays(
            rare_ids.offsets.astype(np.int32), words.take(rare_ids.values)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` and `score` per row.

    Both scores are log10 probabilities of the whole text. `base_score` uses a unigram model with
    additive smoothing of 0.1 and one OOV token. `score` uses the maximum-entropy model, which has
    one OOV token per shared leaf. Null or empty texts are scored as just the end token. Each row
    is scored independently, including duplicates and rows with a null id.
    """
    prepare(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.frequent)
    )

    @arrow_udf(
        "n_tokens long, count_gain double, history_gain double, rare array<string>"
    )
    def partial_score_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_batch(chunk, *model_broadcast.value)
                for chunk in iter_text_chunks(texts)
            ]
        )

    partial_scores = docs.select(
        "doc_id", partial_score_udf(sanitize_text()).alias("part")
    )
    row_id = monotonically_increasing_id().alias("row_id")
    partial_scores = materialize_to_scratch(
        partial_scores.select(row_id, "doc_id", "part.*"), "scores"
    )
    rare_word_scores = (
        partial_scores.select("row_id", explode("rare").alias("word"))
        .join(model.rare_words, "word")
        .groupBy("row_id")
        .agg(
            count("*").alias("rare_known"),
            F.sum(F.log10(col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )

    n_tokens = col("n_tokens")
    count_gain = col("count_gain") + zeroifnull("rare_gain")
    seen_mass = model.n_tokens / SMOOTHING + model.n_distinct
    return (
        partial_scores.withColumn("rare", array_size("rare"))
        .join(rare_word_scores, "row_id", "left")
        .select(
            "doc_id",
            n_tokens,
            (n_tokens - col("rare") + zeroifnull("rare_known")).alias("n_known"),
            (count_gain - n_tokens * log10(seen_mass + 1)).alias("base_score"),
            (
                count_gain
                + col("history_gain")
                - n_tokens * log10(seen_mass + NUM_OOV_CLASSES)
            ).alias("score"),
        )
    )
