"""Tests for the toxicity classifier's gradients, full-text coverage and accuracy.

The toxic words are synthetic test data.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm import gru, queries, text_classifier, toxicity, word_features
from stallbook.llm.flat import RaggedArray
from tests.llm.support import (
    LABELS_SCHEMA,
    documents,
    is_held_out,
    edge_case_rows,
    prose,
    rude,
    with_clashes,
)
from tests.support import (
    query_with_views,
    create_df,
    collect_in_order,
    get_physical_plan,
    rows,
    values,
)

FAST_TRAINING = text_classifier.TrainingConfig(steps=60)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (prose if doc_id % 4 else rude)(doc_id, 20 + doc_id) for doc_id in range(160)
    ]
    records = edge_case_rows(*texts)
    labels = [(doc_id, int(doc_id in range(0, 160, 4))) for doc_id, _ in records]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    tables = (documents(spark, records), create_df(spark, LABELS_SCHEMA, labels))
    return toxicity.fit(*map(with_clashes, tables), FAST_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 1])
    texts = pa.array([prose(1, 5), prose(2, 60), prose(3, 130)])
    words, encoded_texts = word_features.split_normalised_words(texts)
    features = word_features.extract_features(words)
    vocabulary = word_features.Vocabulary(np.unique(features.values))
    network = gru.Weights(
        *(weight.astype(float) for weight in gru.Weights.random(4, 3, rng))
    )
    embeddings = rng.normal(0, 0.2, (len(vocabulary.hashes), 4))
    untrained = text_classifier.Classifier(vocabulary, embeddings, network, np.zeros(2))

    def compute_loss():
        return -np.log(np.abs(1 - labels - untrained.probabilities(texts))).mean()

    gradients = untrained.gradients(vocabulary.look_up(features), encoded_texts, labels)
    for parameter, gradient in zip(untrained.parameters(), gradients, strict=True):
        step = rng.normal(0, 1e-7, parameter.shape) * (gradient != 0)
        loss_before = compute_loss()
        parameter += step
        assert (
            compute_loss() - loss_before
            == pytest.approx((gradient * step).sum(), rel=1e-3)
            != 0
        )


@pytest.mark.parametrize("length", [0, 1, 48, 49, 88, 89, 1000])
def test_overlapping_windows_cover_every_word(length):
    words = np.arange(length + 3)
    windows = text_classifier.build_sliding_windows(
        RaggedArray.of_sizes(words, np.array([length, 3]))
    )
    doc_windows, _ = windows.lists()
    assert set(doc_windows.ravel()) - {-1} == set(range(length))
    assert all(
        previous[-1] > current[0]
        for previous, current in zip(doc_windows, doc_windows[1:])
    )


def test_detects_unseen_toxic_word_variants_in_short_and_long_texts(spark, model):
    passage = rude("new", 60, endings=["ling", "ness"])
    toxic_texts = [passage, passage.upper(), f"{prose('before', 30_000)} {passage}"]
    records = edge_case_rows(
        *toxic_texts, prose("clean", 30_000), *(prose(-n, 100) for n in range(200, 220))
    )
    docs = with_clashes(documents(spark, records))
    scored_df = toxicity.score(docs, model)
    scores = dict(collect_in_order(scored_df, "text", "score"))
    assert {text for text, score in scores.items() if score >= 0.5} == set(toxic_texts)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] == 0
    assert "Exchange" not in get_physical_plan(scored_df)

    non_toxic_df = toxicity.filter_non_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert Counter(collect_in_order(non_toxic_df, "doc_id", "text")) == Counter(
        records[3:]
    )


def test_batch_without_words_scores_zero(spark, model):
    assert list(model.probabilities(pa.array(["", " "]))) == [0, 0]
    assert rows(toxicity.score(documents(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, [(1, "some words"), (2, None)])
    untrained = toxicity.fit(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert values(toxicity.score(docs, untrained), "score") == [0, 0]


def test_training_on_two_words_gives_finite_probabilities():
    classifier = text_classifier.train(
        pa.array(["a", "b"]), np.array([0, 1]), 0.5, FAST_TRAINING
    )
    assert np.isfinite(classifier.probabilities(pa.array(["a", "c"]))).all()


def test_recall_and_specificity_on_held_out_documents(spark, large_dir):
    # Exclude low-quality toxic documents: in some, noise has overwritten the toxic words.
    labels = dict(
        query_with_views(
            large_dir, "SELECT doc_id, toxic FROM labels WHERE quality = 1 OR toxic = 0"
        )
    )
    scored_rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id, 5) for row in scored_rows)
    assert all(row.predicted == (row.score >= 0.5) for row in scored_rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.95 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[0, 0] >= 0.99 * (
        confusion_matrix[0, 0] + confusion_matrix[0, 1]
    )
