"""End-to-end tests that each pipeline stage processes the previous stage's output.

The toxic words and the credential are synthetic test data.
"""

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    edge_case_rows,
    prose,
    rude,
    with_clashes,
)
from tests.support import create_df, rows, values


def write_corpus(spark, folder, records, labels):
    with_clashes(documents(spark, records)).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    labelled_texts = [
        (prose if doc_id % 4 else rude)(doc_id, 60 + doc_id) for doc_id in range(120)
    ]
    text_with_secret = f"{prose('leak', 80)} password=Zk29WxbR4m"
    dirty_texts = [
        prose("junk", 80).replace(" ", " ### "),
        labelled_texts[1],
        f"{labelled_texts[2]} again",
        text_with_secret,
    ]
    records = edge_case_rows(*labelled_texts, *dirty_texts)
    folder = write_corpus(
        spark, tmp_path, records, [(n, int(n % 4 == 0)) for n in range(120)]
    )

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], folder).write.parquet(f"{folder}/{name}")
        results.append(spark.read.parquet(f"{folder}/{name}"))
    (
        source_df,
        non_toxic_df,
        high_quality_df,
        deduplicated_df,
        redacted_df,
        packed_df,
    ) = results
    assert all(result.dtypes == source_df.dtypes for result in results[:-1])
    assert source_df.columns[:5] == DOCUMENTS_SCHEMA.names

    clean_ids = [doc_id for doc_id in range(120) if doc_id % 4]
    assert values(non_toxic_df, "doc_id") == [
        None,
        None,
        *clean_ids,
        *range(120, 134),
        133,
    ]
    assert values(high_quality_df, "doc_id") == [
        None,
        *clean_ids,
        121,
        122,
        123,
        132,
        133,
        133,
    ]
    assert (
        values(deduplicated_df, "doc_id")
        == values(redacted_df, "doc_id")
        == [None, *clean_ids, 123, 132, 133]
    )
    redacted_text = text_with_secret.replace("Zk29WxbR4m", "[SECRET]")
    assert rows(
        redacted_df.exceptAll(deduplicated_df), "doc_id", "text", "n_chars"
    ) == [(123, redacted_text, len(redacted_text))]
    assert values(packed_df.where("piece = 0"), "doc_id") == values(
        redacted_df, "doc_id"
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []
