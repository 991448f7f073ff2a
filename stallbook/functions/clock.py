"""Parsing, formatting and arithmetic for timezone-naive timestamps.

Spark's `date_format` and `timestamp_diff` convert naive timestamps using the session time zone,
which shifts times that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat,
    dayofmonth,
    get,
    hour,
    lit,
    month,
    rpad,
    split,
    translate,
    when,
    year,
)

from stallbook.schemas import DATE, LONG, TEXT, TIME

MICROS_PER_SECOND = 1_000_000

# YYYY-MM-DDTHH:MM:SS in ASCII digits, with an optional fraction of one to six digits.
TIMESTAMP_PATTERN = r"\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ANCHORED_TIMESTAMP_PATTERN = rf"\A{TIMESTAMP_PATTERN}\z"


def parse_time(text: Column) -> Column:
    """Strictly parse `text` as a timestamp, without trimming. Return null if it is invalid."""
    return when(
        text.rlike(_ANCHORED_TIMESTAMP_PATTERN) & ~text.startswith("0000"),
        text.try_cast(TIME),
    )


def time_defect(text: Column) -> Column:
    """Return the reason `parse_time` rejected `text`: 'missing', 'impossible' or 'malformed'."""
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(text.rlike(_ANCHORED_TIMESTAMP_PATTERN), "impossible")
        .otherwise("malformed")
    )


def format_time(time: Column) -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, omitted for whole seconds."""
    parts = split(translate(time.cast(TEXT), " ", "T"), r"\.")
    fraction = concat(lit("."), rpad(get(parts, 1), 6, "0"))
    return concat(get(parts, 0), coalesce(fraction, lit("")))


def calendar_fields(time: Column) -> dict[str, Column]:
    """Extract the hour, day of month, month and year without time zone conversion."""
    return {
        "hour": hour(time),
        "day": dayofmonth(time),
        "month": month(time),
        "year": year(time),
    }


def micros_between(start: Column, end: Column) -> Column:
    """Return wall-clock microseconds from `start` to `end`, negative if `end` is earlier."""
    return ((end - start).cast("decimal(19,6)") * MICROS_PER_SECOND).cast(LONG)


def day_literal(day: date) -> Column:
    """Build a date literal, passed as a string so that calendar conversion cannot shift it."""
    return lit(day.isoformat()).cast(DATE)


def distinct_days(day: Column | str = "sale_date") -> Column:
    """Collect distinct dates as YYYY-MM-DD strings. Cardinality is bounded by the date range."""
    return collect_set(day).cast("array<string>")
