"""Tests for language model normalisation, learning from context and exact token counts."""

import math
from collections import Counter

import numpy as np
import pytest

from stallbook.llm import language_model, maxent, queries
from stallbook.llm.flat import RaggedArray
from tests.llm.support import (
    documents,
    is_held_out,
    edge_case_rows,
    prose,
    with_clashes,
    split_words,
)
from tests.support import query_with_views, rows


def reference_tokens(text):
    return [*split_words(text), None]


def unigram_scores(train_records, records):
    counts = Counter(
        token for _, text in train_records for token in reference_tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = []
    for doc_id, text in records:
        token_counts = [counts[token] for token in reference_tokens(text)]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        scores.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                pytest.approx(score, rel=1e-9),
            )
        )
    return sorted(scores, key=lambda row: (row[0] is not None, row[0] or 0, row[1]))


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    untrained = maxent.Model.untrained(rng.random(maxent.LEAVES), hash_bits=6)
    return untrained.moved(rng.normal(0, 0.5, untrained.empty_counts().shape[1:]))


def as_tokens(texts):
    leaves = np.array(texts).ravel()
    contexts = maxent.hash_contexts(np.full(len(leaves), -1), leaves)
    return maxent.Tokens(
        leaves, RaggedArray.of_sizes(contexts, np.array([len(text) for text in texts]))
    )


def test_conditional_probabilities_sum_to_one(random_model):
    tokens = as_tokens([[3, 200, 41, leaf] for leaf in range(maxent.LEAVES)])
    gains = random_model.log10_gains(tokens)[3::4]
    assert (10**gains * random_model.prior.ravel()).sum() == pytest.approx(1, abs=1e-5)
    assert gains.std() > 0.1


def test_gradient_equals_observed_minus_expected_counts(random_model):
    rng = np.random.default_rng(1)
    tokens = as_tokens(rng.integers(0, maxent.LEAVES, (20, 10)))
    observed, expected = counts = random_model.empty_counts()
    random_model.add_counts(tokens, *counts)
    step = rng.normal(0, 1e-2, observed.shape)
    gain_plus, gain_minus = (
        random_model.moved(sign * step).log10_gains(tokens).sum() for sign in (1, -1)
    )
    slope = (gain_plus - gain_minus) / 2 * math.log(10)
    assert slope == pytest.approx(((observed - expected) * step).sum(), rel=1e-2)


def test_edge_case_counts_are_exact_with_partially_broadcast_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "TOKENS_PER_TASK", 1000)
    monkeypatch.setattr(language_model, "SUM_FAN_IN", 2)
    train_records = edge_case_rows(*["the stall sells hot tea"] * 40)
    records = [
        *train_records,
        (98, "tea hot sells stall the"),
        (99, f"unseen É {prose(1, 50)}"),
    ]
    config = language_model.TrainingConfig(steps=2, broadcast_words=100)
    model = language_model.fit(with_clashes(documents(spark, train_records)), config)
    actual = rows(language_model.score(with_clashes(documents(spark, records)), model))
    assert [row[:4] for row in actual] == unigram_scores(train_records, records)

    scores = {row[0]: row[3:] for row in actual}
    assert all(-math.inf < score < 0 for _, score in scores.values())
    assert scores[0][1] > scores[0][0] + 1
    assert scores[0][1] > scores[98][1] + 1


def test_very_long_words_are_counted_exactly_but_not_broadcast(spark):
    long_word = "é" * 50_000
    train_records = [
        (1, f"{long_word}a {long_word}A {long_word}b"),
        (2, f"see {long_word}a"),
    ]
    records = [*train_records, (3, f"{long_word}c {long_word}b")]
    model = language_model.fit(
        documents(spark, train_records), language_model.TrainingConfig(steps=1)
    )
    actual = rows(language_model.score(documents(spark, records), model))
    assert [row[:4] for row in actual] == unigram_scores(train_records, records)
    assert (
        model.frequent.words.nbytes <= model.n_distinct * language_model.MAX_WORD_BYTES
    )


def test_all_tokens_are_oov_with_empty_training_set(spark):
    model = language_model.fit(documents(spark, []))
    [(*counts, score)] = rows(
        language_model.score(documents(spark, [(1, "a b")]), model)
    )
    assert counts == [1, 3, 0, 0.0]
    assert score == pytest.approx(
        -3 * math.log10(language_model.NUM_OOV_CLASSES), abs=1e-4
    )
    assert rows(language_model.score(documents(spark, []), model)) == []


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    records = query_with_views(medium_dir, "SELECT doc_id, text FROM documents")
    train_records = [row for row in records if not is_held_out(row[0], 10)]
    scored_rows = (
        queries.language_model_scores(spark, medium_dir).orderBy("doc_id").collect()
    )
    baseline_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert baseline_scores == unigram_scores(train_records, records)
    assert {row.train_tokens for row in scored_rows} == {
        sum(len(reference_tokens(t)) for _, t in train_records)
    }

    held_out_rows = [row for row in scored_rows if row.held_out]
    assert len(held_out_rows) == len(records) - len(train_records)
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert gain > 0.1
