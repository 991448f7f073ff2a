"""Tests that quality metrics are exact and rule order affects cost but not which rows pass."""

import random
import re
from collections import Counter

from pyspark.sql.functions import assert_true

from stallbook.llm import quality, queries
from stallbook.llm.quality import RuleEstimate, QualityRule
from tests.llm.support import documents, edge_case_rows, prose, with_clashes
from tests.support import (
    query_with_views,
    collect_in_order,
    get_physical_plan,
    rows,
    values,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_measures(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    parts = [
        "a a ",
        "A ",
        "b\n",
        "a",
        "1 ",
        "\x01",
        "#",
        "🎡 ",
        "\n",
        "\r\n",
        " ",
        "\xa0",
        "\x0b",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.choice([4, 12, 200]))) for _ in range(300)
    ]
    records = edge_case_rows(*texts, "a a a", "a a a a")
    evaluated_df = quality.evaluate_rules(
        with_clashes(documents(spark, records)), report=MEASURES
    )
    assert Counter(collect_in_order(evaluated_df, "doc_id", *MEASURES)) == Counter(
        (doc_id, *reference_measures(text or "")) for doc_id, text in records
    )
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", get_physical_plan(evaluated_df)
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = prose(1, 50)
    rejected_text_by_rule = {
        "too_short": prose(1, 49),
        "repeated_phrases": f"{clean_text} {prose(2, 26)} {prose(2, 26)}",
        "many_symbols": clean_text.replace(" ", " | "),
        "mostly_capitals": clean_text.upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1060))),
        "repeated_lines": clean_text + "\nmenu" * 9,
        "run_together": " ".join(word * 8 for word in clean_text.split()),
        "spaced_out": " ".join(map(chr, range(0x4E00, 0x4E40))),
    }
    half_repeated = f"{clean_text} {prose(2, 25)} {prose(2, 25)}"
    records = list(
        enumerate([clean_text, half_repeated, *rejected_text_by_rule.values(), None])
    )
    docs = with_clashes(documents(spark, [*records, (None, clean_text), records[0]]))
    reasons = [
        reason
        for _, reason in rows(quality.evaluate_rules(docs), "doc_id", "rejected_by")
    ]
    assert reasons == [None, None, None, None, *rejected_text_by_rule, "too_short"]
    filtered_df = quality.filter_by_quality(docs)
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs.columns,
        [None, 0, 0, 1],
    )


def test_rejection_rate_excludes_rows_rejected_by_earlier_rules():
    rules = [QualityRule(name, None) for name in ("dear", "twin", "cheap", "other")]
    outcomes = {
        (True, True, True, False): 50,
        (True, False, False, True): 10,
        (False,) * 4: 40,
    }
    cascade = quality.order_by_rejection_per_cost(rules, [100, 2, 1, 5], outcomes)
    assert [(estimate.rule.name, estimate.rejection_rate) for estimate in cascade] == [
        ("cheap", 0.5),
        ("other", 0.2),
        ("twin", 0),
        ("dear", 0),
    ]


def test_cheaper_of_two_equivalent_rules_runs_first(spark):
    expensive_rule = QualityRule("dear", lambda n_repeat_words: n_repeat_words >= 0)
    cheap_rule = QualityRule("cheap", lambda n_chars: n_chars >= 0)
    docs = documents(spark, [(doc_id, prose(doc_id, 5000)) for doc_id in range(20)])
    assert [
        estimate.rule
        for estimate in quality.plan_cascade(docs, [expensive_rule, cheap_rule])
    ] == [cheap_rule, expensive_rule]


def test_cascade_short_circuits_after_first_rejection(spark, monkeypatch):
    asserting_rule = QualityRule(
        "trap", lambda n_words: assert_true(n_words >= 50).isNotNull()
    )
    cascade = [RuleEstimate(rule, 1, 0) for rule in (quality.RULES[0], asserting_rule)]
    monkeypatch.setattr(quality, "plan_cascade", lambda *_: cascade)
    docs = documents(spark, [(1, "short"), (2, prose(1, 50))])
    assert values(quality.filter_by_quality(docs), "doc_id") == [2]


def test_evaluate_rules_handles_empty_input(spark):
    assert rows(quality.evaluate_rules(documents(spark, []))) == []


def test_rules_agree_with_quality_labels(spark, medium_dir):
    labels = dict(query_with_views(medium_dir, "SELECT doc_id, quality FROM labels"))
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    verdicts = {
        row.doc_id: row.kept for row in verdicts_df.collect() if row.n_words >= 50
    }
    matches = [
        passed == labels[doc_id]
        for doc_id, passed in verdicts.items()
        if doc_id in labels
    ]
    assert sum(matches) >= 0.99 * len(matches) > 100
