"""Tests that secrets are detected at exact offsets and classified by ownership.

All credentials are fake test data and grant no access.
"""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from stallbook.llm import queries, secret_scan
from stallbook.session import changed_settings
from tests.llm.support import documents, edge_case_rows, with_clashes
from tests.support import collect_in_order, get_physical_plan, rows, values

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
ACCESS_KEY = "AKIA" + "MADEUP7Q2ZK9W4XB"
HEX = "9f8e7d6c5b4a" * 2
HIGH_ENTROPY_TOKEN = "q7Zk29WxbR4mT8vLp3Nc6Yd1Hs5Jf0Ga"


def reference_spans(text):
    matches = (
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in sorted(matches)]


def findings_by_id(spark, records, *fields):
    findings = collect_in_order(secret_scan.scan(documents(spark, records)))
    return {
        n: [tuple(secret[f] for f in fields) for secret in secrets]
        for n, secrets in findings
    }


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        "\n",
        "🎡",
        "é",
        "abc",
    ]
    parts += ["AKIA", "token=", "secret : '", ACCESS_KEY, ACCESS_KEY[:-1], HEX, HEX[1:]]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.choice([3, 8, 30]))) for _ in range(300)]
    records = edge_case_rows(*texts, f"🎡 token={HEX} " * 3000)
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")

    def build_summary(doc_id, spans):
        kind_counts = Counter(span.partition(":")[0] for span in spans)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
        )

    result_df = queries.secret_spans(spark, str(tmp_path))
    actual = result_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(
        build_summary(doc_id, reference_spans(text)) for doc_id, text in records
    )
    for row in actual:
        high_confidence_spans = re.findall(r"(?:assign|access|hex):[\d:]+", row.spans)
        assert build_summary(row.doc_id, high_confidence_spans) == row[:5]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    records = [
        (1, f"🎡 Token = '{HEX}' {HIGH_ENTROPY_TOKEN}"),
        (2, f"{HEX}api_key:{ACCESS_KEY} token=short"),
    ]
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans") == [
        (1, "assign:2:35,hex:11:35,opaque:37:69"),
        (2, "hex:0:25,assign:24:52,access:32:52"),
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    multi_owner_records = [
        (n, f"key {ACCESS_KEY} or {HIGH_ENTROPY_TOKEN}", f"owner {n}") for n in range(3)
    ]
    single_owner_records = [
        (n, f"{HEX} or {HIGH_ENTROPY_TOKEN[::-1]}", "one owner") for n in range(3, 63)
    ]
    records = [
        *multi_owner_records,
        *single_owner_records,
        single_owner_records[0],
        (63, "password = changeme1", None),
    ]
    findings = findings_by_id(
        spark, records, "kind", "verdict", "n_owners", "n_repositories"
    )
    assert findings[0] == [("access", "example", 3, 3)]
    assert findings[3] == [("hex", "live", 1, 60), ("opaque", "live", 1, 60)]
    assert findings[63] == [("assign", "placeholder", 1, 1)]


def test_ownership_join_spreads_hot_key_across_partitions_without_aqe(spark):
    docs = documents(
        spark, [(doc_id, ACCESS_KEY, f"owner {doc_id % 5}") for doc_id in range(800)]
    )
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, no_aqe_or_broadcast):
        candidates_df = secret_scan.candidates(docs)
        joined_df = secret_scan.join_ownership(
            candidates_df, secret_scan.ownership(candidates_df)
        )
        partition_counts_df = joined_df.groupBy(
            spark_partition_id(), "n_owners", "n_repositories"
        ).count()
        partition_sizes = values(
            partition_counts_df.where("n_owners = 5 AND n_repositories = 800"), "count"
        )
    assert sum(partition_sizes) == 800
    assert max(partition_sizes) < 300


def test_each_additional_secret_kind_is_detected_once(spark):
    examples = {
        "vendor": ("use ", f"ghp_{HIGH_ENTROPY_TOKEN}", "."),
        "jwt": ("", f"eyJhbGc.eyJzdWI.{HIGH_ENTROPY_TOKEN}", ""),
        "bearer": ("Authorization: Bearer ", f"b{HIGH_ENTROPY_TOKEN}", "\n"),
        "url": ("db://stall:", "Zk29WxbR4m", "@host.invalid/x"),
        "private_key": (
            "BEGIN PRIVATE KEY-----\n",
            f"c{HIGH_ENTROPY_TOKEN}\nd{HIGH_ENTROPY_TOKEN}",
            "\n-----END",
        ),
    }
    records = list(enumerate(map("".join, examples.values())))
    assert findings_by_id(spark, records, "kind", "start", "end") == {
        doc_id: [(kind, len(prefix), len(prefix + secret))]
        for doc_id, (kind, (prefix, secret, _)) in enumerate(examples.items())
    }


def test_redaction_replaces_only_secrets(spark):
    expected_redactions = {
        f"﻿🎡 token = '{HEX}' é {ACCESS_KEY}": "﻿🎡 token = '[SECRET]' é [SECRET]",
        f"{HEX}{ACCESS_KEY}﻿!": "[SECRET]﻿!",
        f"secret:x{HEX}y{HEX}z, token=short": "secret:[SECRET], token=short",
        "token=short": "token=short",
    }
    records = edge_case_rows(*expected_redactions)
    records += [records[0], (None, records[1][1])]
    docs = with_clashes(documents(spark, records))
    redacted_df = secret_scan.redact(docs)
    assert redacted_df.columns == docs.columns
    assert Counter(collect_in_order(redacted_df, "doc_id", "text", "key")) == Counter(
        (doc_id, expected_redactions.get(text, text), "theirs")
        for doc_id, text in records
    )


def test_scan_and_redact_handle_empty_input(spark):
    assert rows(secret_scan.scan(documents(spark, []))) == []
    assert rows(secret_scan.redact(documents(spark, []))) == []
