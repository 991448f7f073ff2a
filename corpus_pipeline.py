"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the
`documents` schema; the last returns the sequence and position of each document chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.llm import quality, secret_scan, toxicity
from stallbook.llm.corpus import Corpus, is_held_out
from stallbook.llm.jaccard import JaccardJoin
from stallbook.llm.queries import sequence_layout
from stallbook.llm.runtime import materialize_to_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    One fifth of the labels are held out for evaluating the classifier's accuracy.
    """
    corpus = Corpus(spark, sf_dir)
    model = toxicity.fit(corpus.documents, corpus.labels.where(~is_held_out(folds=5)))
    return toxicity.filter_non_toxic(docs, model)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return JaccardJoin(docs).keep_one_per_group()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No rows are dropped."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and assign its chunks to positions in 1,024-token sequences."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir), name)
    return docs
