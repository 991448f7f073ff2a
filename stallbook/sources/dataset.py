"""A folder of input tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallbook import schemas
from stallbook.sources.sales import valid_sales


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema. Missing columns raise instead of reading as null."""
    schemas.require_columns(spark.read.parquet(path).columns, schema, path)
    return spark.read.schema(schema).parquet(path)


class LegacyStar(NamedTuple):
    """The legacy star schema tables, in which any key may be null, duplicated or missing."""

    facts: DataFrame
    times: DataFrame
    vendors: DataFrame
    products: DataFrame


@dataclass(frozen=True)
class Dataset:
    """Lazily loaded input tables in `folder`. Only the tables a job accesses need to exist."""

    spark: SparkSession
    folder: str

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{name}.parquet", schema)

    @cached_property
    def transactions(self) -> DataFrame:
        """The operational sales log, keyed by `transaction_id`."""
        return self._table("pos_transactions", schemas.TRANSACTIONS)

    @cached_property
    def sales(self) -> DataFrame:
        """The transactions that have a valid timestamp."""
        return valid_sales(self.transactions)

    @cached_property
    def vendors(self) -> DataFrame:
        """The vendor catalog, keyed by `vendor_id`."""
        return self._table("pos_vendors", schemas.VENDORS)

    @cached_property
    def products(self) -> DataFrame:
        """The product catalog, keyed by `product_id`."""
        return self._table("pos_products", schemas.PRODUCTS)

    @cached_property
    def feed(self) -> DataFrame:
        """Transactions by load batch, delivered at least once and possibly out of order."""
        return self._table("transaction_feed", schemas.FEED)

    @cached_property
    def vendor_snapshots(self) -> DataFrame:
        """A full snapshot of the vendor catalog for each load."""
        return self._table("vendor_snapshots", schemas.VENDOR_SNAPSHOTS)

    @cached_property
    def product_snapshots(self) -> DataFrame:
        """A full snapshot of the product catalog for each load."""
        return self._table("product_snapshots", schemas.PRODUCT_SNAPSHOTS)

    @cached_property
    def staging_lines(self) -> DataFrame:
        """The raw lines of legacy staging files, numbered in write order."""
        return self._table("staging_lines", schemas.STAGING_LINES)

    @cached_property
    def till_lines(self) -> DataFrame:
        """Point-of-sale line items that have no id or amount yet."""
        return self._table("till_lines", schemas.TILL_LINES)

    @cached_property
    def saved_filters(self) -> DataFrame:
        """Users' saved dashboard filters, keyed by `filter_id`."""
        return self._table("dashboard_filters", schemas.SAVED_FILTERS)

    @cached_property
    def old_star(self) -> LegacyStar:
        """The star schema exported from the legacy system."""
        return LegacyStar(
            self._table("stored_fact_sales", schemas.LEGACY_FACTS),
            self._table("stored_dim_time", schemas.LEGACY_TIMES),
            self._table("stored_dim_vendor", schemas.VENDORS),
            self._table("stored_dim_product", schemas.PRODUCTS),
        )
