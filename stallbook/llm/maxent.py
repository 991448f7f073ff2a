"""Batched NumPy routines for a maximum-entropy language model with feature hashing.

A token's probability factorises as:

    P(class | history) * P(slot | class, history) * P(token | class, slot)

The first two factors are softmaxes over `WIDTH` outcomes each, whose logits sum one weight row per
history feature (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Each (class, slot)
pair is a leaf. The most frequent tokens have a dedicated leaf. Other tokens share a leaf by
suffix and split its probability in proportion to their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stallbook.llm.flat import RaggedArray, splitmix64

WIDTH = 16
LEAVES = WIDTH * WIDTH
FREQUENT_WORD_CLASSES = 4

# Context token distances for each feature: bigram, trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

# Context tokens beyond this frequency rank are represented by their leaf, so they share weights.
CONTEXT_TOKENS = 1024
BLOCK_TOKENS = 2**16

# Tokens per chunk, sized so that their odds stay in the CPU cache while all factors are applied.
CACHED_TOKENS = 2**11


class Tokens(NamedTuple):
    """Per-token leaf ids (`leaves`) and context hashes (`contexts`) for a batch of texts."""

    leaves: np.ndarray
    contexts: RaggedArray


def assign_leaves(words: pa.Array, ranks: np.ndarray) -> np.ndarray:
    """Return each word's leaf id, given its frequency rank (-1 for unranked words)."""
    data, offsets = word_bytes = RaggedArray.of_strings(words)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    last_byte = padded[offsets[1:] + 1].astype(np.int64) * (word_bytes.sizes > 0)
    suffix = (
        padded[offsets[1:]].astype(np.int64) * (word_bytes.sizes > 1) << 8 | last_byte
    )
    shared_leaves = (
        FREQUENT_WORD_CLASSES + splitmix64(last_byte) % (WIDTH - FREQUENT_WORD_CLASSES)
    ) * WIDTH + splitmix64(suffix) % WIDTH
    return np.where(
        (ranks >= 0) & (ranks < FREQUENT_WORD_CLASSES * WIDTH),
        ranks,
        shared_leaves.astype(np.int64),
    )


def hash_contexts(ranks: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return a 32-bit context hash per word, from its rank if frequent and otherwise its leaf."""
    context_ids = np.where(
        (ranks >= 0) & (ranks < CONTEXT_TOKENS), LEAVES + ranks, leaves
    )
    return splitmix64(context_ids).astype(np.uint32)


def _hash_features(contexts: RaggedArray) -> np.ndarray:
    """Return one hash per feature and token. Histories never cross text boundaries."""
    positions = contexts.places()
    hashes = np.zeros((len(FEATURES), len(positions)), np.uint32)
    for feature_hashes, distances in zip(hashes, FEATURES):
        for distance in distances:
            feature_hashes += np.roll(contexts.values, distance) * (
                positions >= distance
            )
            feature_hashes *= np.uint32(0x9E3779B1)
    return hashes


class _SoftmaxLevel(NamedTuple):
    """The class or slot softmax for a block of tokens; `totals` normalises each token's `odds`."""

    block: slice
    level: int
    rows: np.ndarray
    outcomes: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class Model:
    """Leaf `prior` probabilities, and `weights` indexed by (level, feature, hash row, outcome)."""

    prior: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, leaf_counts: np.ndarray, hash_bits: int) -> Model:
        """Create a model with zero weights, which predicts the prior regardless of history."""
        prior = np.maximum(leaf_counts / leaf_counts.sum(), 1e-20).reshape(WIDTH, WIDTH)
        return cls(prior, np.zeros((2, len(FEATURES), 2**hash_bits, WIDTH), np.float32))

    @cached_property
    def _factors(self) -> np.ndarray:
        """Exponentiated weights, cached to avoid computing `exp` for every token and outcome."""
        return np.exp(self.weights)

    def _apply_factors(
        self, level: int, rows: np.ndarray, odds: np.ndarray
    ) -> np.ndarray:
        """Multiply `odds` in place by the factors at `rows` and return each token's sum."""
        totals = np.empty(len(odds), np.float32)
        ones = np.ones(WIDTH, np.float32)
        for start in range(0, len(odds), CACHED_TOKENS):
            chunk = slice(start, start + CACHED_TOKENS)
            chunk_odds = odds[chunk]
            for factors, active_rows in zip(self._factors[level], rows[:, chunk]):
                chunk_odds *= factors.take(active_rows, axis=0)
            totals[chunk] = chunk_odds @ ones
        return totals

    def _choices(self, tokens: Tokens) -> Iterator[_SoftmaxLevel]:
        hash_size = self.weights.shape[2]
        hashes = _hash_features(tokens.contexts)
        class_prior = self.prior.sum(axis=1)
        slot_prior = (self.prior / class_prior[:, None]).astype(np.float32)
        for start in range(0, len(tokens.leaves), BLOCK_TOKENS):
            block = slice(start, start + BLOCK_TOKENS)
            classes, slots = np.divmod(tokens.leaves[block], WIDTH)
            class_rows = hashes[:, block].astype(np.int64) * hash_size >> 32
            levels = (
                (
                    class_rows,
                    classes,
                    np.tile(class_prior.astype(np.float32), (len(classes), 1)),
                ),
                (
                    (class_rows + classes) & (hash_size - 1),
                    slots,
                    slot_prior.take(classes, axis=0),
                ),
            )
            for level, (rows, outcomes, odds) in enumerate(levels):
                totals = self._apply_factors(level, rows, odds)
                yield _SoftmaxLevel(block, level, rows, outcomes, odds, totals)

    def log10_gains(self, tokens: Tokens) -> np.ndarray:
        """Return log10(P(token | history) / P(token)) for each token."""
        ratios = 1 / self.prior.ravel()[tokens.leaves]
        for softmax in self._choices(tokens):
            target_odds = softmax.odds.take(
                np.arange(0, softmax.odds.size, WIDTH) + softmax.outcomes
            )
            ratios[softmax.block] *= target_odds / softmax.totals
        return np.log10(ratios)

    def add_counts(
        self, tokens: Tokens, observed: np.ndarray, expected: np.ndarray
    ) -> None:
        """Accumulate the `observed` and `expected` feature-outcome counts in place.

        Their difference is the log-likelihood gradient. Adjacent outcomes are packed into the real
        and imaginary parts of a complex number, which halves the number of scatter-adds.
        """
        hash_size = self.weights.shape[2]
        for softmax in self._choices(tokens):
            outcome_offsets = (softmax.outcomes & ~1) * hash_size + (
                softmax.outcomes & 1
            )
            for counts, rows in zip(observed[softmax.level], softmax.rows):
                np.add.at(counts.ravel(), outcome_offsets + 2 * rows, 1.0)
            scale = (1 / softmax.totals).astype(np.complex128)
            for pair, odds in enumerate(softmax.odds.view(np.complex64).T):
                probabilities = odds * scale
                for sums, rows in zip(expected[softmax.level, :, pair], softmax.rows):
                    np.add.at(sums.ravel().view(np.complex128), rows, probabilities)

    def empty_counts(self) -> np.ndarray:
        """Allocate zeroed observed and expected counts by level, feature, outcome pair and row."""
        n_levels, n_features, hash_size, _ = self.weights.shape
        return np.zeros((2, n_levels, n_features, WIDTH // 2, hash_size, 2))

    def moved(self, delta: np.ndarray) -> Model:
        """Return a new model with `delta` added to the weights. `delta` uses the counts layout."""
        updated_weights = self.weights + delta.swapaxes(2, 3).reshape(
            self.weights.shape
        )
        return Model(self.prior, np.ascontiguousarray(updated_weights, np.float32))
