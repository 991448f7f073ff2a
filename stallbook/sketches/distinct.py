"""Approximate distinct counts from mergeable daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from stallbook.functions.clock import micros_between
from stallbook.functions.measures import coalesce_zero, total_transactions
from stallbook.operators.periods import aggregate_by_period
from stallbook.schemas import TIME

# 2^15 HyperLogLog registers: 32 KiB per sketch and a standard error of about 0.6%.
LOG2_REGISTERS = 15


def daily_sketches(sales: DataFrame) -> DataFrame:
    """Compute each day's exact sales count and HLL sketches of its vendor ids and timestamps."""
    epoch_micros = micros_between(lit("1970-01-01").cast(TIME), col("sale_time"))
    return sales.groupBy("sale_date").agg(
        total_transactions(),
        hll_sketch_agg("vendor_id", LOG2_REGISTERS).alias("active_vendors"),
        hll_sketch_agg(epoch_micros, LOG2_REGISTERS).alias("clock_times"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge the output of `daily_sketches` into daily, monthly and overall estimates."""
    transactions = coalesce_zero(F.sum("total_transactions")).alias(
        "total_transactions"
    )
    distinct_counts = (
        coalesce_zero(hll_sketch_estimate(hll_union_agg(name))).alias(name)
        for name in ("active_vendors", "clock_times")
    )
    return aggregate_by_period(
        sketches, ["day", "month"], transactions, *distinct_counts
    )
