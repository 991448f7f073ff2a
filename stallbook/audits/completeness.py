"""Completeness checks for missing and late-arriving sales."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_if,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    sequence,
    shiftright,
    to_date,
    when,
)

from stallbook.functions.clock import MICROS_PER_SECOND, micros_between
from stallbook.operators.joins import materialize_lookup
from stallbook.operators.ordering import with_running_aggregates
from stallbook.operators.quantiles import cumulative_counts, quantile
from stallbook.schemas import LONG
from stallbook.sources.sales import FEED_ORDER, first_deliveries, valid_sales

LOAD_INTERVAL_MICROS = 60 * MICROS_PER_SECOND


def find_skipped_transactions(feed: DataFrame) -> DataFrame:
    """Return transactions the extract skips because they first arrive at or below its watermark."""
    batch_max_ids = feed.groupBy("batch_no").agg(F.max("transaction_id").alias("id"))
    watermarks = with_running_aggregates(
        batch_max_ids, ["batch_no"], ["id"], aggregate=F.max
    ).select("batch_no", greatest("id_before", lit(0)).alias("mark"))
    return (
        first_deliveries(
            feed.select("transaction_id", *FEED_ORDER, "received_at", "amount")
        )
        .join(materialize_lookup(watermarks), "batch_no")
        .where(col("transaction_id") <= col("mark"))
        .select("transaction_id", "batch_no", "received_at", "amount", "mark")
    )


def _get_gap_boundaries(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return logged ids that may border a gap, plus feed ids missing from the log.

    Ids are packed into 64-bit bitmap words before the shuffle. This deduplicates them, shrinks a
    dense log 64-fold, and identifies ids that have both neighbours and can be dropped.
    """
    bit_mask = expr("shiftleft(1L, int(transaction_id & 63))")
    word_index = shiftright("transaction_id", 6).alias("word")
    empty_mask = lit(0).cast(LONG)
    is_positive = col("transaction_id") > 0
    bitmaps = (
        transactions.where(is_positive)
        .select(word_index, bit_mask.alias("logged"), empty_mask.alias("fed"))
        .union(feed.where(is_positive).select(word_index, empty_mask, bit_mask))
        .groupBy("word")
        .agg(bit_or("logged").alias("logged"), bit_or("fed").alias("fed"))
        .withColumn("continues_run", expr("logged & shiftleft(logged, 1)"))
        .withColumn("inside_run", expr("continues_run & shiftrightunsigned(logged, 1)"))
    )

    def is_bit_set(bitmap_expr: str) -> Column:
        return getbit(expr(bitmap_expr), "place") == 1

    transaction_id = col("word") * 64 + col("place")
    return (
        bitmaps.withColumn("place", explode(sequence(lit(0), lit(63))))
        .where(is_bit_set("(logged | fed) & ~inside_run"))
        .select(
            transaction_id.alias("id"),
            when(is_bit_set("logged"), transaction_id).alias("logged"),
            is_bit_set("continues_run").alias("continues_run"),
        )
    )


def find_id_gaps(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return gaps between the log's positive ids, counting the missing ids found in the feed."""
    return (
        with_running_aggregates(
            _get_gap_boundaries(transactions, feed), ["id"], ["logged"], aggregate=F.max
        )
        .where(~col("continues_run"))
        .groupBy((col("logged_before") + 1).alias("gap_start"))
        .agg(
            (F.min("logged") - 1).alias("gap_end"),
            count_if(col("logged").isNull()).alias("delivered_ids"),
        )
        .withColumn("missing_ids", col("gap_end") - col("gap_start") + 1)
        .where(col("missing_ids") > 0)
        .select("gap_start", "gap_end", "missing_ids", "delivered_ids")
    )


def compute_daily_arrival_lag(feed: DataFrame) -> DataFrame:
    """Summarize lag from sale to first valid delivery by arrival date, with exact quantiles."""
    sales = valid_sales(feed).select(
        "transaction_id", *FEED_ORDER, "received_at", "sale_time"
    )
    lags = first_deliveries(sales).select(
        to_date("received_at").alias("received_date"),
        micros_between(col("sale_time"), col("received_at")).alias("lag"),
    )
    late_count = when(col("lag") > LOAD_INTERVAL_MICROS, col("count")).otherwise(0)
    return (
        cumulative_counts(lags, "received_date", "lag")
        .groupBy("received_date")
        .agg(
            F.sum("count").alias("arrivals"),
            F.sum(late_count).alias("late_arrivals"),
            quantile("lag", Fraction(1, 2)).alias("median_lag_micros"),
            quantile("lag", Fraction(99, 100)).alias("p99_lag_micros"),
            F.max("lag").alias("max_lag_micros"),
        )
    )
