"""Named queries that run the text operators on a directory of corpus tables.

When an operator's output is as large as the corpus, its query returns counts and digests instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from stallbook.llm import (
    bpe,
    chat,
    language_model,
    licenses,
    packing,
    quality,
    search,
    secret_scan,
    toxicity,
)
from stallbook.llm.corpus import Corpus, is_held_out
from stallbook.llm.jaccard import JaccardJoin


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, returning its token count and digests of both results.

    Ids are hashed as little-endian unsigned 32-bit integers, and the text as UTF-8.
    """
    tokenizer = bpe.Tokenizer.from_file()
    encoded = bpe.encode(Corpus(spark, data_dir).documents, tokenizer, as_bytes=True)
    return bpe.decode(encoded, tokenizer, output="decoded").select(
        "doc_id",
        floor(octet_length("ids") / bpe.TOKEN_ID_DTYPE.itemsize).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a language model trained on 90% of the corpus."""
    docs = Corpus(spark, data_dir).documents
    held_out = is_held_out(folds=10)
    model = language_model.fit(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts by kind and by verdict.

    Each document is treated as a repository and its source as the owner. `base_sha256` hashes the
    spans of the kinds that are reported regardless of owner. Those spans cover the full match, so
    an assignment's span starts at the variable name. Spans are sorted by start, then by kind.
    """
    kinds = array(*(lit(detector.kind) for detector in secret_scan.DETECTORS))

    def to_sortable_span(secret: Column) -> Column:
        is_certain = secret.kind.isin(*secret_scan.CERTAIN_KINDS)
        start = when(is_certain, secret.match_start).otherwise(secret.start)
        return struct(
            start.alias("start"),
            array_position(kinds, secret.kind).alias("detector"),
            concat_ws(":", secret.kind, start, secret.end).alias("span"),
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span))["span"], ",")

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return array_size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    return secret_scan.scan(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in secret_scan.CERTAIN_KINDS),
        sha2(
            format_spans(filter_secrets("kind", *secret_scan.CERTAIN_KINDS)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by five-word shingle Jaccard similarity >= 75%."""
    return JaccardJoin(Corpus(spark, data_dir).documents).components()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's main measures, with flags for failing a base rule and passing all rules."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality.evaluate_rules(Corpus(spark, data_dir).documents, report=report)
    base_failed = quality.fails_any(
        quality.BASE_RULES, {name: col(name) for name in report}
    )
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner product neighbours of each vector whose id is divisible by 50."""
    vectors = search.quantize_embeddings(Corpus(spark, data_dir).embeddings)
    return search.search_top_k(
        search.build_index(vectors), vectors.where(col("vec_id") % 50 == 0), k=5
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their category, and the matching sentences."""
    scanned = licenses.scan(Corpus(spark, data_dir).documents)
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity with a model trained on the labels of 80% of the ids."""
    corpus = Corpus(spark, data_dir)
    held_out = is_held_out(folds=5)
    model = toxicity.fit(corpus.documents, corpus.labels.where(~held_out))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score(corpus.documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize, split and pack `docs`; return each piece's position and the CRC-32 of its ids."""
    pieces = packing.split_into_pieces(
        bpe.encode(docs, bpe.Tokenizer.from_file(), as_bytes=True)
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents after best-fit packing into 1,024-token sequences."""
    return sequence_layout(Corpus(spark, data_dir).documents)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with each participant as the assistant, including loss spans."""
    samples = chat.rotate_perspectives(Corpus(spark, data_dir).conversations)
    n_turns = array_size("messages").alias("n_turns")
    return samples.select(
        "conv_id", "segment", "participant", n_turns, "text", "loss_spans"
    )
