"""Shared sales measures that keep all reports consistent.

Revenue is always the amount charged, including refunds. It is never recalculated from
catalog prices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, try_divide

from stallbook.schemas import MONEY_TOTAL


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as an unrounded double, or null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def sums(*columns: str) -> list[Column]:
    """Sum each column, preserving its name."""
    return [F.sum(column).alias(column) for column in columns]


def revenue() -> Column:
    """Return the group's revenue, or null if all amounts are null."""
    return money_sum("amount").alias("revenue")


def total_revenue() -> Column:
    """Return the total revenue KPI, or 0 if there are no non-null amounts."""
    return coalesce_zero(money_sum("amount")).alias("total_revenue")


def total_transactions() -> Column:
    """Count all sales, including those with a null amount."""
    return count("*").alias("total_transactions")


def average_ticket() -> Column:
    """Average the non-null amounts, defaulting to 0. May differ from revenue / transactions."""
    return coalesce_zero(safe_divide(F.sum("amount"), count("amount"))).alias(
        "average_ticket"
    )


def active_vendors() -> Column:
    """Return the exact distinct count of vendors with sales, including those not in the catalog."""
    return count_distinct("vendor_id").alias("active_vendors")


def subtotals() -> list[Column]:
    """Return additive measures. The sum keeps the name `amount` so `revenue` can roll it up."""
    return [
        count("*").alias("sales"),
        count("amount").alias("priced_sales"),
        F.sum("amount").alias("amount"),
    ]


def aggregate_subtotals() -> list[Column]:
    """Roll up `subtotals` rows into `total_transactions`, `total_revenue` and `average_ticket`."""
    return [
        coalesce_zero(F.sum("sales")).alias("total_transactions"),
        total_revenue(),
        coalesce_zero(safe_divide(F.sum("amount"), F.sum("priced_sales"))).alias(
            "average_ticket"
        ),
    ]
