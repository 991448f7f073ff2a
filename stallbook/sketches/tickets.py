"""Ticket amount percentiles and frequent vendor-product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from stallbook.functions.measures import coalesce_zero
from stallbook.functions.money import from_cents, to_cents
from stallbook.storage.scratch import checkpoint_with_stats

# A KLL sketch of this size has a normalized rank error of at most about 0.15%.
KLL_SIZE = 2048
PERCENTILES = (50, 90, 99)


def ticket_percentiles(sales: DataFrame) -> DataFrame:
    """Return each vendor's ticket count and approximate, non-interpolated amount percentiles."""
    sketch = kll_sketch_agg_bigint(to_cents(col("amount")), KLL_SIZE)
    probabilities = lit([percent / 100 for percent in PERCENTILES])
    return (
        sales.dropna(subset=["vendor_id", "amount"])
        .groupBy("vendor_id")
        .agg(
            count("*").alias("tickets"),
            kll_sketch_get_quantile_bigint(sketch, probabilities).alias("cents"),
        )
        .select(
            "vendor_id",
            "tickets",
            *(
                from_cents(col("cents")[i]).alias(f"p{p}")
                for i, p in enumerate(PERCENTILES)
            ),
        )
    )


def frequent_pairs(sales: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return the vendor-product pairs that account for at least `1 / support_denominator` of sales.

    The counts are exact. Partial aggregation before the shuffle is cheaper than maintaining a
    frequent-items sketch and avoids a final merge in a single task.
    """
    counts, stats = checkpoint_with_stats(
        sales.select("vendor_id", "product_id")
        .dropna()
        .groupBy("vendor_id", "product_id")
        .count(),
        all_sales=coalesce_zero(F.sum("count")),
    )
    frequent = counts.where(col("count") * support_denominator >= stats.all_sales)
    return frequent.withColumnRenamed("count", "estimated_sales")
