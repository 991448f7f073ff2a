"""The operational store: vendor and product catalogs and the append-only sales log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from stallbook.functions.clock import format_time
from stallbook.functions.money import line_amount
from stallbook.operators.ordering import assign_row_numbers
from stallbook.plans.merge import (
    add_catalog_entries,
    insert_new_transactions,
    max_id_after_merge,
)
from stallbook.plans.steps import run_concurrently
from stallbook.schemas import (
    PRODUCTS,
    TILL_LINES,
    TRANSACTIONS,
    VENDORS,
    conform_to_schema,
)
from stallbook.storage.scratch import checkpoint
from stallbook.storage.table import Table


def with_catalog_amount(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add each line's `amount` at the catalog price; it is null for an unknown product."""
    amount = line_amount(col("quantity"), col("price")).alias("amount")
    prices = products.select("product_id", "price")
    return lines.join(prices, "product_id", "left").select(*lines.columns, amount)


class Store:
    """The operational tables stored under one root path."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.vendors = Table(spark, f"{location}/vendors", VENDORS)
        self.products = Table(spark, f"{location}/products", PRODUCTS)
        self.transactions = Table(spark, f"{location}/transactions", TRANSACTIONS)

    def set_up(self, vendors: DataFrame, products: DataFrame) -> Store:
        """Create any missing tables and seed the catalogs, skipping existing ids."""
        self.transactions.create()
        run_concurrently(
            self.spark,
            lambda: add_catalog_entries(self.vendors, vendors),
            lambda: add_catalog_entries(self.products, products),
        )
        return self

    def import_log(self, transactions: DataFrame) -> None:
        """Import transactions that already have unique ids, skipping those already stored."""
        insert_new_transactions(
            self.transactions,
            conform_to_schema(transactions, TRANSACTIONS, "the sales log"),
        )

    def record(self, till_lines: DataFrame) -> DataFrame:
        """Price the till lines, append them with sequential ids and return the appended rows.

        Ids are ordered by `rung_at`, then by the other columns. Identical lines are separate sales.
        """
        snapshot = self.transactions.snapshot()
        last_id = max_id_after_merge(snapshot, 0)
        lines = checkpoint(conform_to_schema(till_lines, TILL_LINES, "the till lines"))
        # Break ties by checkpoint position so that many identical lines do not skew the sort.
        lines = lines.withColumn("copy", monotonically_increasing_id())
        numbered = assign_row_numbers(
            lines, [*TILL_LINES.names, "copy"], "transaction_id", after=last_id
        )
        priced_lines = with_catalog_amount(numbered.rows, self.products.read())
        snapshot.commit(
            priced_lines.withColumn("sold_at", format_time(col("rung_at"))),
            notes={"highest_id": last_id + numbered.size},
            arranged=True,
        )
        return snapshot.read_folders(
            self.transactions.snapshot().folders - snapshot.folders
        )
