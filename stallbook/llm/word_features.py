"""Whole-word and character n-gram features for text classification.

N-grams let a classifier recognise unseen inflections and compounds of known words.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.flat import RaggedArray, splitmix64, split_words

NGRAM_BYTES = 6
PASSAGE_WORDS = 200
FILTER_MASK = np.uint64(2**20 - 1)

# Minimum G statistic for a feature's association with the label to count as significant.
MIN_G_STATISTIC = 10.0


def split_normalised_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Tokenize `texts`, returning the distinct words and each text as indices into them.

    Words are lowercased and stripped of leading and trailing punctuation.
    """
    raw_words, codes = split_words(texts)
    words = pc.ascii_trim(
        pc.utf8_lower(raw_words), string.punctuation
    ).dictionary_encode()
    return words.dictionary, RaggedArray(
        words.indices.to_numpy()[codes.values], codes.offsets
    )


def extract_features(words: pa.Array) -> RaggedArray:
    """Return each word's feature hashes: even for prefixes and n-grams, odd for the whole word."""
    data, offsets = padded_words = RaggedArray.of_strings(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    positions = padded_words.places()
    ngrams = np.zeros(len(data), np.int64)
    for lag in range(NGRAM_BYTES):
        ngrams = ngrams << 8 | np.roll(data, lag) * (positions >= lag)
    prefix_hashes = np.cumsum(splitmix64(positions << 8 | data))
    prefix_hashes -= np.repeat(prefix_hashes[offsets[:-1]], padded_words.sizes)
    hashes = np.stack([splitmix64(ngrams), prefix_hashes], axis=1).ravel() << np.uint64(
        1
    )
    hashes[2 * offsets[1:] - 1] |= np.uint64(1)
    return RaggedArray(hashes, 2 * offsets)


def is_whole_word(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64(1) == 1


@dataclass(frozen=True)
class Vocabulary:
    """A model's feature vocabulary, stored as sorted `hashes`."""

    hashes: np.ndarray

    @cached_property
    def _possible(self) -> np.ndarray:
        """Bitmap prefilter that rejects nearly all out-of-vocabulary features without a search."""
        bitmap = np.zeros(int(FILTER_MASK) + 1, bool)
        bitmap[self.hashes & FILTER_MASK] = True
        return bitmap

    def look_up(self, features: RaggedArray) -> RaggedArray:
        """Map each word's `features` to vocabulary indices, dropping out-of-vocabulary features."""
        candidates = features.where(
            self._possible[(features.values & FILTER_MASK).view(np.int64)]
        )
        indices = np.searchsorted(self.hashes[:-1], candidates.values)
        return RaggedArray(indices, candidates.offsets).where(
            self.hashes[indices] == candidates.values
        )


def _compute_g_statistic(doc_freqs: np.ndarray, label_counts: np.ndarray) -> np.ndarray:
    """Compute each feature's G statistic from its per-label document frequencies."""
    observed = np.stack([doc_freqs, label_counts - doc_freqs])
    expected = observed.sum(axis=1, keepdims=True) * label_counts / label_counts.sum()
    return 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum((0, 1))


def _count_document_frequencies(
    features: RaggedArray, n_features: int, texts: RaggedArray, labels: np.ndarray
) -> np.ndarray:
    """Compute the length-normalised document frequency for each label and feature.

    Each text contributes its occurrences per `PASSAGE_WORDS` words, capped at 1. Binary presence
    would be misleading: a few long texts with the same label share many rare words by chance.
    """
    doc_freqs = np.zeros((2, n_features), np.float32)
    for label, words in zip(labels, texts.lists()):
        feature_ids, occurrences = np.unique(
            features.take(words).values, return_counts=True
        )
        doc_freqs[label, feature_ids] += np.minimum(
            1, occurrences * PASSAGE_WORDS / max(1, len(words))
        )
    return doc_freqs


def select(
    features: RaggedArray,
    texts: RaggedArray,
    labels: np.ndarray,
    max_predictive_features: int,
    n_common_words: int,
) -> tuple[Vocabulary, np.ndarray]:
    """Select the features most associated with the label, plus the most common words as context.

    Also returns each feature's contribution to the log odds of label 1, or 0 for context features.
    """
    encoded = pa.array(features.values).dictionary_encode()
    hashes = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    doc_freqs = _count_document_frequencies(
        RaggedArray(codes, features.offsets), len(hashes), texts, labels
    )
    is_recurring = doc_freqs.sum(axis=0) > 1
    hashes = hashes[is_recurring]
    doc_freqs = doc_freqs[:, is_recurring]

    label_counts = np.bincount(labels, minlength=2)[:, None]
    g_statistics = _compute_g_statistic(doc_freqs, label_counts)
    top_indices = np.argsort(-g_statistics, kind="stable")[:max_predictive_features]
    word_indices = np.flatnonzero(is_whole_word(hashes))
    common_indices = word_indices[
        np.argsort(-doc_freqs.sum(axis=0)[word_indices], kind="stable")[:n_common_words]
    ]
    selected = np.union1d(
        top_indices[g_statistics[top_indices] >= MIN_G_STATISTIC], common_indices
    )
    selected = selected[np.argsort(hashes[selected])]
    negative_rates, positive_rates = (doc_freqs[:, selected] + 0.5) / (label_counts + 1)
    log_odds = np.log(positive_rates / negative_rates) * (
        g_statistics[selected] >= MIN_G_STATISTIC
    )
    return Vocabulary(hashes[selected]), log_odds
