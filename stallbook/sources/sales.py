"""Convert raw transactions to validated sales.

A transaction is a raw source row with a string timestamp. It is a sale if that string parses
strictly as a valid timestamp. No other validation applies: null amounts, refunds and unknown
vendors or products are all kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, explode, lit, to_date

from stallbook.functions.clock import format_time, parse_time
from stallbook.operators.selection import first_per_key
from stallbook.schemas import INT, TIME, TRANSACTIONS, require_columns

FEED_ORDER = ("batch_no", "delivery_id")


def as_transactions(df: DataFrame) -> DataFrame:
    """Check for the required transaction columns and normalize `sold_at` to a string.

    The input column may also be named `timestamp`, or hold timestamps without a time zone.
    """
    df = df.withColumnRenamed("timestamp", "sold_at")
    require_columns(df.columns, TRANSACTIONS, "the source")
    if df.schema["sold_at"].dataType == TIME:
        return df.withColumn("sold_at", format_time(col("sold_at")))
    return df


def with_sale_time(transactions: DataFrame) -> DataFrame:
    """Add `sale_time` and `sale_date`, both null where `sold_at` is invalid."""
    # Filters are not pushed down through a generator, so the string is parsed once per row rather
    # than again for each downstream filter. Parsing dominates the cost of a scan.
    sale_time = explode(array(parse_time(col("sold_at"))))
    parsed_df = transactions.withColumn("sale_time", sale_time)
    return parsed_df.withColumn("sale_date", to_date("sale_time"))


def valid_sales(transactions: DataFrame) -> DataFrame:
    """Return transactions with a valid timestamp, replacing `sold_at` with the parsed columns."""
    return with_sale_time(transactions).where("sale_time IS NOT NULL").drop("sold_at")


def _arrival_order(df: DataFrame) -> list[str]:
    """Return the feed's sort columns; other sources sort by all columns for determinism."""
    feed_columns = [name for name in FEED_ORDER if name in df.columns]
    return feed_columns if "delivery_id" in feed_columns else feed_columns + df.columns


def first_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the earliest delivery."""
    return first_per_key(df, "transaction_id", _arrival_order(df))


def latest_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the latest delivery."""
    return first_per_key(
        df, "transaction_id", [desc(name) for name in _arrival_order(df)]
    )


def batch_no_column(df: DataFrame) -> Column:
    """Return the `batch_no` column, or a null literal for data that is not from the feed."""
    return col("batch_no") if "batch_no" in df.columns else lit(None).cast(INT)


def batch_numbers(*tables: DataFrame) -> list[int]:
    """Return the distinct batch numbers across `tables` in ascending order, one per load."""
    batch_no_df = reduce(
        DataFrame.union, (table.select("batch_no") for table in tables)
    )
    return sorted(row.batch_no for row in batch_no_df.distinct().collect())


def filter_by_batch(df: DataFrame, batch_no: int) -> DataFrame:
    """Return the rows in the given batch."""
    return df.where(col("batch_no") == batch_no)


def batches(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch number with its rows, in load order."""
    for batch_no in batch_numbers(df):
        yield batch_no, filter_by_batch(df, batch_no)
