"""Exact quantiles for groups of any size."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stallbook.functions.measures import coalesce_zero
from stallbook.operators.ordering import with_running_aggregates


def cumulative_counts(df: DataFrame, by: str, value_col: str) -> DataFrame:
    """Return `count`, `count_before` and `count_total` for each group and distinct value."""
    return with_running_aggregates(
        df.groupBy(by, value_col).count(), [value_col], ["count"], by=[by]
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate `cumulative_counts` output to the value at 1-based rank ceil(probability * n)."""
    cumulative_count = coalesce_zero("count_before") + col("count")
    reaches_rank = (
        cumulative_count * probability.denominator
        >= col("count_total") * probability.numerator
    )
    return F.min(when(reaches_rank, col(value_col)))
