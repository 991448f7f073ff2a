"""A recurrent text classifier trained on document-level labels.

Each word is represented by its embedding concatenated with the sum of its character n-gram
embeddings. The `gru` network scores every overlapping window of a text. The text's logit is a
log-sum-exp over its top-scoring windows, so one positive passage is enough. A learned log-length
term corrects for the spurious matches that accumulate in long texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stallbook.llm import gru, word_features
from stallbook.llm.flat import RaggedArray, splitmix64, concat_ranges

WINDOW_WORDS = 48
STRIDE_WORDS = 40
TOP_WINDOWS = 4
POOLING_TEMPERATURE = 2.0
BLOCK_WINDOWS = 512
NUM_DEDUP_HASHES = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. Each step samples `batch_texts` texts per label."""

    telling_features: int = 2**14
    common_words: int = 32
    embedding_size: int = 8
    hidden_size: int = 16
    steps: int = 160
    batch_texts: int = 16
    learning_rate: float = 0.02
    seed: int = 0


class _ForwardResult(NamedTuple):
    """Per-text `logits`, plus the word ids, text index and pooling weight of each top window."""

    logits: np.ndarray
    windows: np.ndarray
    owners: np.ndarray
    shares: np.ndarray


def build_sliding_windows(texts: RaggedArray) -> RaggedArray:
    """Split texts into overlapping windows of word ids; -1 pads a text shorter than one window."""
    last_start = np.maximum(texts.sizes - WINDOW_WORDS, 0)
    window_counts = np.where(texts.sizes > 0, -(-last_start // STRIDE_WORDS) + 1, 0)
    window_indices = RaggedArray.of_sizes(
        concat_ranges(np.zeros_like(window_counts), window_counts), window_counts
    )
    text_indices = window_indices.owners()
    starts = texts.offsets[text_indices] + np.minimum(
        window_indices.values * STRIDE_WORDS, last_start[text_indices]
    )
    positions = starts[:, None] + np.arange(WINDOW_WORDS)
    word_ids = texts.values.take(positions, mode="clip")
    return RaggedArray(
        np.where(positions < texts.offsets[text_indices + 1, None], word_ids, -1),
        window_indices.offsets,
    )


def _compute_length_features(texts: RaggedArray) -> np.ndarray:
    log_lengths = np.log1p(texts.sizes / (TOP_WINDOWS * STRIDE_WORDS))
    return np.stack([np.ones_like(log_lengths), log_lengths])


@dataclass(frozen=True)
class Classifier:
    """GRU classifier with one row of `embeddings` per feature.

    Whole-word features use the first half of a row, and subword features use the second half.
    """

    vocabulary: word_features.Vocabulary
    embeddings: np.ndarray
    network: gru.Weights
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 for a text without words."""
        words, encoded_texts = word_features.split_normalised_words(texts)
        feature_ids = self.vocabulary.look_up(word_features.extract_features(words))
        return gru.sigmoid(self._read(self._inputs(feature_ids), encoded_texts).logits)

    def _inputs(self, feature_ids: RaggedArray) -> np.ndarray:
        """Embed each word from its `feature_ids`, and append a zero vector for padding."""
        word_indices = feature_ids.owners()
        n_rows = len(feature_ids.sizes) + 1
        sums = [
            np.bincount(word_indices, column[feature_ids.values], n_rows)
            for column in self.embeddings.T
        ]
        return np.tanh(np.stack(sums, axis=1, dtype=self.embeddings.dtype))

    def _read(self, inputs: np.ndarray, texts: RaggedArray) -> _ForwardResult:
        windows = build_sliding_windows(texts)
        logits = np.empty(len(windows.values))
        for start in range(0, len(logits), BLOCK_WINDOWS):
            block = slice(start, start + BLOCK_WINDOWS)
            logits[block] = gru.logits(
                self.network, inputs.take(windows.values[block].T, axis=0)
            )

        text_indices = windows.owners()
        top_indices = np.lexsort((-logits, text_indices))[
            windows.places() < TOP_WINDOWS
        ]
        exp_logits = np.exp(logits[top_indices] / POOLING_TEMPERATURE)
        exp_sums = np.bincount(text_indices[top_indices], exp_logits, len(texts.sizes))
        with np.errstate(divide="ignore"):
            pooled_logits = POOLING_TEMPERATURE * np.log(
                exp_sums
            ) + self.biases @ _compute_length_features(texts)
        return _ForwardResult(
            pooled_logits,
            windows.values[top_indices],
            text_indices[top_indices],
            exp_logits / exp_sums[text_indices[top_indices]],
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.network, self.biases]

    def gradients(
        self, feature_ids: RaggedArray, texts: RaggedArray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradient of the mean log loss on `texts` for each of the `parameters`."""
        inputs = self._inputs(feature_ids)
        outputs = self._read(inputs, texts)
        errors = (gru.sigmoid(outputs.logits) - labels) / len(labels)
        d_logits = (errors[outputs.owners] * outputs.shares).astype(inputs.dtype)
        d_network, d_windows = gru.gradients(
            self.network, inputs[outputs.windows.T], d_logits
        )

        d_inputs = np.zeros_like(inputs)
        d_embeddings = np.zeros_like(self.embeddings)
        np.add.at(d_inputs, outputs.windows.T, d_windows)
        np.add.at(
            d_embeddings,
            feature_ids.values,
            (d_inputs * (1 - inputs**2))[feature_ids.owners()],
        )
        embedding_mask = _build_embedding_mask(
            self.vocabulary, self.embeddings.shape[1] // 2
        )
        return [
            d_embeddings * embedding_mask,
            *d_network,
            _compute_length_features(texts) @ errors,
        ]


def _build_embedding_mask(
    vocabulary: word_features.Vocabulary, embedding_size: int
) -> np.ndarray:
    return word_features.is_whole_word(vocabulary.hashes)[:, None] == (
        np.arange(2 * embedding_size) < embedding_size
    )


def _init_classifier(
    vocabulary: word_features.Vocabulary,
    log_odds: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Classifier:
    """Initialize a classifier. Embeddings start from feature log odds, as none are pretrained."""
    embedding_size = config.embedding_size
    embeddings = (
        rng.normal(0, 0.02, (len(log_odds), 2 * embedding_size))
        + 0.05 * log_odds[:, None]
    )
    embeddings = (
        embeddings * _build_embedding_mask(vocabulary, embedding_size)
    ).astype(np.float32)
    network = gru.Weights.random(2 * embedding_size, config.hidden_size, rng)
    biases = np.array([-POOLING_TEMPERATURE * np.log(TOP_WINDOWS), 0])
    return Classifier(vocabulary, embeddings, network, biases)


def _deduplicate_texts(
    texts: RaggedArray, labels: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Deduplicate texts that have the same label and share a MinHash of their word bigrams.

    This removes most near-duplicates, which would otherwise make their words appear predictive.
    """
    for seed in range(NUM_DEDUP_HASHES):
        previous_word_ids = np.roll(texts.values, 1).astype(np.int64) * (
            texts.places() > 0
        )
        bigram_hashes = splitmix64(
            splitmix64(previous_word_ids << 32 | texts.values) + np.uint64(seed)
        )
        min_hashes = np.minimum.reduceat(bigram_hashes, texts.offsets[:-1]).view(
            np.int64
        )
        unique_indices = np.sort(
            np.unique(2 * min_hashes + labels, return_index=True)[1]
        )
        texts = texts.take(unique_indices)
        labels = labels[unique_indices]
    return texts, labels


def train(
    texts: pa.Array, labels: np.ndarray, prior: float, config: TrainingConfig
) -> Classifier:
    """Train with Adam on `texts` of both labels. `prior` is the population rate of label 1."""
    rng = np.random.default_rng(config.seed)
    words, encoded_texts = word_features.split_normalised_words(texts)
    encoded_texts, labels = _deduplicate_texts(encoded_texts, labels)
    features = word_features.extract_features(words)
    vocabulary, log_odds = word_features.select(
        features, encoded_texts, labels, config.telling_features, config.common_words
    )
    feature_ids = vocabulary.look_up(features)
    model = _init_classifier(vocabulary, log_odds, config, rng)

    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    moments = [np.zeros((2, *parameter.shape)) for parameter in model.parameters()]
    for step in range(1, config.steps + 1):
        batch_indices = np.concatenate(
            [rng.choice(indices, config.batch_texts) for indices in indices_by_label]
        )
        batch = encoded_texts.take(batch_indices)
        word_ids, codes = np.unique(batch.values, return_inverse=True)
        gradients = model.gradients(
            feature_ids.take(word_ids),
            RaggedArray(codes, batch.offsets),
            labels[batch_indices],
        )
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - step / (config.steps + 1))
        )
        learning_rate *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for parameter, gradient, (first_moment, second_moment) in zip(
            model.parameters(), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-4)

    # Training batches were class-balanced, so correct the intercept for the true prior.
    return replace(model, biases=model.biases + [np.log(prior / (1 - prior)), 0])
