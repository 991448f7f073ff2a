"""Test timestamp and money column functions against Python reference results."""

import random
import re
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from stallbook.functions import clock
from stallbook.functions import money as cash
from stallbook.schemas import LONG, MONEY, MONEY_TOTAL, TEXT, TIME, schema_of
from tests.odd_tables import MAX_AMOUNT, INVALID_TIMES, EDGE_CASE_TIMES
from tests.support import create_df, collect_in_order, money


def evaluate_column_function(spark, function, types, cases):
    schema = schema_of(
        **{f"argument_{i}": data_type for i, data_type in enumerate(types)}
    )
    result = create_df(spark, schema, cases).select(function(*map(col, schema.names)))
    return [value for (value,) in collect_in_order(result)]


def parse_reference_timestamp(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?",
        text or "",
        re.ASCII,
    )
    try:
        return match and datetime(
            *map(int, [*match.groups()[:6], (match[7] or "").ljust(6, "0")])
        )
    except ValueError:
        return None


def test_parses_only_valid_timestamps_in_exact_format(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TIMES + INVALID_TIMES
    # Fuzz valid timestamps by deleting, inserting or replacing one character.
    for text in rng.choices(EDGE_CASE_TIMES, k=3000):
        pos = rng.randrange(len(text) + 1)
        texts.append(
            text[:pos]
            + rng.choice(["", *"0369 -:.TZ+"])
            + text[pos + rng.randrange(2) :]
        )
    parsed = evaluate_column_function(
        spark, clock.parse_time, [TEXT], [(text,) for text in texts]
    )
    assert parsed == [parse_reference_timestamp(text) for text in texts]


def test_classifies_invalid_timestamps(spark):
    expected_reasons = {
        None: "missing",
        "": "missing",
        "0000-01-01T00:00:00": "impossible",
        "2024-02-30T00:00:00.5": "impossible",
        "2024-03-01T12:00:00Z": "malformed",
        " ": "malformed",
    }
    actual = evaluate_column_function(
        spark, clock.time_defect, [TEXT], [(text,) for text in expected_reasons]
    )
    assert actual == list(expected_reasons.values())


def test_formats_timestamps_as_iso_8601(spark):
    times = [parse_reference_timestamp(text) for text in EDGE_CASE_TIMES]
    formatted = evaluate_column_function(
        spark, clock.format_time, [TIME], [(time,) for time in [*times, None]]
    )
    assert formatted == [*(time.isoformat() for time in times), None]


def test_durations_ignore_daylight_saving(spark):
    times = [parse_reference_timestamp(text) for text in EDGE_CASE_TIMES]
    pairs = [(start, end) for start in times for end in times]
    micros = evaluate_column_function(spark, clock.micros_between, [TIME, TIME], pairs)
    assert micros == [
        (end - start) // timedelta(microseconds=1) for start, end in pairs
    ]


def test_line_amount_is_null_on_overflow(spark):
    line_items = [
        (3, money("6.50")),
        (-2, money("0.01")),
        (None, money(1)),
        (2, money(MAX_AMOUNT)),
    ]
    amounts = evaluate_column_function(
        spark, cash.line_amount, [LONG, MONEY], line_items
    )
    assert amounts == [money("19.50"), money("-0.02"), None, None]


def test_means_are_rounded_once_and_half_to_even(spark):
    cases = [(cents, count) for cents in range(-12, 13) for count in (1, 2, 4, 7)]
    cases.append((5_000_001, 10_000_000))
    totals = [(Decimal(cents) / 100, count) for cents, count in cases]
    means = evaluate_column_function(
        spark, cash.mean_to_the_cent, [MONEY_TOTAL, LONG], totals
    )
    assert means == [Decimal(round(Fraction(*case))) / 100 for case in cases]


def test_unit_prices_are_rounded_half_up(spark):
    line_items = [(money("0.05"), 2), (money("0.07"), 3), (money(MAX_AMOUNT), 2**62)]
    assert evaluate_column_function(
        spark, cash.unit_cents, [MONEY, LONG], line_items
    ) == [3, 2, 0]


def test_formats_amounts_and_counts_for_display(spark):
    amounts = [(money("1234.5"),), (money(-3),), (money(0),)]
    assert evaluate_column_function(spark, cash.dollars_text, [MONEY], amounts) == [
        "$1,234.50",
        "$-3.00",
        "$0.00",
    ]
    assert evaluate_column_function(
        spark, cash.count_text, [LONG], [(12345,), (0,)]
    ) == ["12,345", "0"]
