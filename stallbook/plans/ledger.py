"""The arrival ledger: a lightweight fact table holding the first delivered version of each sale.

It has no surrogate keys or dimensions, so it is much cheaper to maintain than the star schema.
It also records when each sale arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, to_date

from stallbook.functions.measures import revenue, total_transactions
from stallbook.plans.merge import insert_new_transactions
from stallbook.schemas import DATED_SALE, DELIVERY, schema_of
from stallbook.sources.sales import first_deliveries, valid_sales
from stallbook.storage.table import Table

LEDGER_SCHEMA = schema_of(DATED_SALE, DELIVERY)


def open_ledger(spark: SparkSession, location: str, *, by_day: bool = False) -> Table:
    """Open the ledger at `location`, creating it if it does not exist.

    `by_day` partitions it by sale date, which speeds up reads of a few days but makes each load
    write a file for every day it touches. Always open a ledger with the same `by_day` value.
    """
    return Table(
        spark, location, LEDGER_SCHEMA, "sale_date" if by_day else None
    ).create()


def record_arrivals(ledger: Table, deliveries: DataFrame) -> None:
    """Append the first valid delivery of each new transaction."""
    insert_new_transactions(ledger, first_deliveries(valid_sales(deliveries)))


def late_arrivals_by_day(arrivals: DataFrame) -> DataFrame:
    """Return each day's transaction count, revenue and number of sales received on a later day."""
    late_count = count_if(to_date("received_at") > col("sale_date")).alias(
        "late_transactions"
    )
    return arrivals.groupBy("sale_date").agg(
        total_transactions(), revenue(), late_count
    )
