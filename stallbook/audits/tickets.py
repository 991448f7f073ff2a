"""Checks for point-of-sale entry errors."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from stallbook.functions.clock import MICROS_PER_SECOND, micros_between
from stallbook.functions.measures import money_sum
from stallbook.operators.joins import materialize_lookup
from stallbook.operators.neighbours import with_previous
from stallbook.operators.quantiles import cumulative_counts, quantile
from stallbook.schemas import LINE_VALUES, SALE

DUPLICATE_WINDOW_MICROS = 2 * MICROS_PER_SECOND
IQR_MULTIPLIER = 3


def summarize_price_mismatches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize amounts that differ from quantity times catalog price, by vendor and product."""
    charged = col("amount")
    expected = col("quantity") * col("price")
    return (
        sales.dropna(subset=["quantity", "amount"])
        .join(products.select("product_id", "price").dropna(), "product_id")
        .groupBy("vendor_id", "product_id")
        .agg(
            count("*").alias("checked_sales"),
            count_if(charged != expected).alias("mismatched_sales"),
            money_sum(greatest(charged - expected, lit(0))).alias("overcharged"),
            money_sum(greatest(expected - charged, lit(0))).alias("undercharged"),
        )
        .where(col("mismatched_sales") > 0)
    )


def find_duplicate_sales(
    sales: DataFrame, within_micros: int = DUPLICATE_WINDOW_MICROS
) -> DataFrame:
    """Return sales that repeat a vendor, product, quantity and amount within `within_micros`."""
    candidates = sales.dropna(subset=["vendor_id", "product_id"]).select(*SALE.names)
    return (
        with_previous(
            candidates, by=LINE_VALUES.names, order=["sale_time", "transaction_id"]
        )
        .select(
            "transaction_id",
            col("previous.transaction_id").alias("previous_id"),
            micros_between(col("previous.sale_time"), col("sale_time")).alias(
                "gap_micros"
            ),
            "vendor_id",
            "product_id",
            "amount",
        )
        .where(col("gap_micros") <= within_micros)
    )


def find_outliers(sales: DataFrame) -> DataFrame:
    """Return sales outside Tukey's outer fences for their product, using exact quartiles."""
    sale_amounts = sales.select("transaction_id", "product_id", "amount").dropna()
    quartiles = (
        cumulative_counts(sale_amounts, "product_id", "amount")
        .groupBy("product_id")
        .agg(
            quantile("amount", Fraction(1, 4)).alias("q1"),
            quantile("amount", Fraction(3, 4)).alias("q3"),
        )
    )
    amount = col("amount")
    q1 = col("q1")
    q3 = col("q3")
    iqr_margin = (q3 - q1) * IQR_MULTIPLIER
    side = when(amount < q1 - iqr_margin, "low").when(amount > q3 + iqr_margin, "high")
    return (
        sale_amounts.join(materialize_lookup(quartiles), "product_id")
        .select(*sale_amounts.columns, q1, q3, side.alias("side"))
        .where(col("side").isNotNull())
    )
