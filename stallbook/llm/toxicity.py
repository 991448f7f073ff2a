"""Train a toxicity classifier on labelled documents and score every window of each text.

The classifier is fitted on a bounded sample and broadcast; its size is capped at about one
megabyte. Scoring takes a single pass with no shuffle and uses only the text column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from stallbook.llm.corpus import sanitize_text
from stallbook.llm.flat import iter_text_chunks
from stallbook.llm.runtime import prepare
from stallbook.llm.text_classifier import Classifier, TrainingConfig, train

SAMPLE_DOCS = 2000
SAMPLE_BYTES = 4 * 2**20
THRESHOLD = 0.5


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    """Sample whole texts by `doc_id` hash, up to `max_docs` and `max_bytes` per label."""
    id_hash = xxhash64("doc_id")
    non_toxic_labels, toxic_labels = (
        labels.where(col("toxic") == label).orderBy(id_hash).limit(max_docs)
        for label in (0, 1)
    )
    text_bytes = octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(id_hash, "text")
    )
    sample = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(non_toxic_labels.union(toxic_labels)), "doc_id")
        .where((text_bytes <= max_bytes) & col("text").rlike(r"\S"))
        .distinct()
        .withColumn("so_far", cumulative_bytes)
        .where(col("so_far") <= max_bytes)
    )
    return sample.toArrow().sort_by([("doc_id", "ascending"), ("so_far", "ascending")])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> Classifier | None:
    """Train on `labels.toxic`, using at most `sample_docs` texts and `sample_bytes` per label.

    Labels are ignored if they are not 0 or 1, or if their id is null or has no non-blank text. An
    id with both labels is treated as toxic. Returns None unless the sample contains both labels.
    """
    valid_labels = (
        labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = _sample_by_label(docs, valid_labels, sample_docs, sample_bytes)
    targets = sample["toxic"].to_numpy()
    if len(np.unique(targets)) < 2:
        return None
    (prior,) = valid_labels.agg(avg("toxic")).first()
    return train(sample["text"].combine_chunks(), targets, prior, config)


def score(
    docs: DataFrame, model: Classifier | None, output_col: str = "score"
) -> DataFrame:
    """Add `output_col` with the probability that each text is toxic.

    Null texts and texts without words score 0, as does every text if `model` is None. Each row is
    scored independently, regardless of its other columns.
    """
    if model is None:
        return docs.withColumn(output_col, lit(0.0))
    prepare(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            broadcast_model.value.probabilities(chunk)
            for chunk in iter_text_chunks(texts)
        ]
        return pa.array(np.concatenate(chunk_scores))

    return docs.withColumn(output_col, predict_toxicity(sanitize_text()))


def filter_non_toxic(
    docs: DataFrame, model: Classifier | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score` below `threshold`, preserving the input columns."""
    scored_docs = score(docs.select(struct("*").alias("doc"), "text"), model)
    return scored_docs.where(col("score") < threshold).select("doc.*")
