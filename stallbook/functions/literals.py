"""Literal expressions. Long lists are sent to Spark as one string to avoid a call per element."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit


def create_single_row_df(spark: SparkSession, *constants: Column) -> DataFrame:
    """Evaluate `constants` as a single-row DataFrame."""
    return spark.sql("SELECT 1").select(*constants)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a JSON string, which the optimizer parses once."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def days_literal(days: Sequence[str]) -> Column:
    """Build a date array literal from YYYY-MM-DD strings."""
    return array_literal(days, "string").cast("array<date>")


def _build_in_predicate(column: str, literals: Iterable[object]) -> str:
    in_list = ", ".join(map(str, sorted(set(literals))))
    return f"`{column}` IN ({in_list})" if in_list else "false"


def id_in(column: str, ids: Iterable[int]) -> Column:
    """Check whether `column` is in `ids`. Supports Parquet predicate pushdown."""
    return expr(_build_in_predicate(column, map(int, ids)))


def filter_array_by_ids(array_column: str, ids: Iterable[int]) -> Column:
    """Filter an array column to the elements in `ids`."""
    return expr(
        f"filter(`{array_column}`, id -> {_build_in_predicate('id', map(int, ids))})"
    )


def day_in(column: str, days: Iterable[str]) -> Column:
    """Check whether `column` is in `days` (YYYY-MM-DD). Supports Parquet predicate pushdown."""
    return expr(
        _build_in_predicate(
            column, (f"DATE '{date.fromisoformat(day)}'" for day in days)
        )
    )


def time_in(column: str, timestamps: Iterable[str]) -> Column:
    """Check whether `column` is in `timestamps` (timezone-naive ISO 8601 strings)."""
    literals = (
        f"TIMESTAMP_NTZ '{datetime.fromisoformat(timestamp)}'"
        for timestamp in timestamps
    )
    return expr(_build_in_predicate(column, literals))
