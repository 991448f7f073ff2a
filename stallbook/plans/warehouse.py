"""The stored star schema: a sales fact table with vendor, product and time dimensions."""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stallbook import schemas
from stallbook.operators.joins import materialize_lookup
from stallbook.plans.merge import max_id_after_merge, last_surrogate_key, row_count
from stallbook.storage.scratch import checkpoint
from stallbook.storage.table import MissingTableError, Snapshot, Table

STAR_TABLES = ("dim_vendor", "dim_product", "dim_time", "fact_sales")
AUXILIARY_TABLES = ("rejects", "loaded_ids", "loaded_ranges")


class WarehouseNotLoadedError(MissingTableError):
    """Raised when a warehouse is queried before its first load."""


def stored_revenue(facts: Snapshot) -> Decimal:
    """Return the total revenue recorded in the fact table's metadata."""
    return Decimal(facts.notes.get("revenue", "0.00"))


def build_fact_metadata(
    facts: Snapshot, added_rows: int, added_revenue: Decimal, max_id: int
) -> dict:
    """Return the fact table's running totals after adding `added_rows` and `added_revenue`.

    Every write updates these totals so that no job has to scan the table to compute them.
    """
    return {
        "rows": row_count(facts) + added_rows,
        "skipped_keys": last_surrogate_key(facts) - row_count(facts),
        "revenue": str(stored_revenue(facts) + added_revenue),
        "highest_id": max_id_after_merge(facts, max_id),
    }


class Warehouse:
    """The star schema, load state and rejects tables stored under one root path."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.dim_vendor = Table(spark, f"{location}/dim_vendor", schemas.VENDORS)
        self.dim_product = Table(spark, f"{location}/dim_product", schemas.PRODUCTS)
        self.dim_time = Table(
            spark, f"{location}/dim_time", schemas.DIM_TIME, "sale_month"
        )
        self.fact_sales = Table(
            spark,
            f"{location}/fact_sales",
            schemas.FACT_SALES,
            "sale_date",
            packed=True,
        )
        self.loaded_ids = Table(
            spark, f"{location}/loaded_ids", schemas.LOADED_IDS, packed=True
        )
        self.loaded_ranges = Table(
            spark, f"{location}/loaded_ranges", schemas.LOADED_RANGES
        )
        self.rejects = Table(spark, f"{location}/rejects", schemas.REJECTS)

    def tables(self) -> dict[str, Table]:
        """Return all tables by name, with the fact table last."""
        return {name: getattr(self, name) for name in (*AUXILIARY_TABLES, *STAR_TABLES)}

    def create(self) -> Warehouse:
        """Create any missing tables, preserving existing data."""
        for table in self.tables().values():
            table.create()
        return self

    def star(self) -> StarSnapshot:
        """Return a read-only snapshot of the star schema, isolated from later loads."""
        if not self.fact_sales.exists():
            raise WarehouseNotLoadedError(
                f"no sales history at {self.location} yet; run the load first"
            )
        # Loads write facts last, so snapshotting them first ensures their dimension rows are visible.
        return StarSnapshot(
            {name: getattr(self, name).snapshot() for name in reversed(STAR_TABLES)}
        )


class StarSnapshot:
    """A point-in-time view of the four star schema tables."""

    def __init__(self, snapshots: dict[str, Snapshot]):
        self.snapshots = snapshots

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return self.snapshots["dim_vendor"].read()

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.snapshots["dim_product"].read()

    @cached_property
    def dim_time(self) -> DataFrame:
        return self.snapshots["dim_time"].read()

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.snapshots["fact_sales"].read()

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables by name."""
        return {name: getattr(self, name) for name in STAR_TABLES}

    def sizes(self) -> dict[str, int]:
        """Return each table's row count from its metadata."""
        return {name: row_count(self.snapshots[name]) for name in STAR_TABLES}

    def revenue(self) -> Decimal:
        """Return the total revenue recorded in the fact table's metadata."""
        return stored_revenue(self.snapshots["fact_sales"])

    def timed_facts(self) -> DataFrame:
        """Return all facts with `sale_time` resolved from `dim_time` by `time_id`.

        Reports read the fact table's denormalized timestamp; this join verifies the foreign keys.
        Every key is looked up, but only the key and timestamp are shuffled. On a mismatch the
        dimension's timestamp is used, and if there is no dimension row, `sale_time` is null.
        """
        sale_time = col("sale_time")
        stored_time = col("stored_time")
        time_lookup = self.dim_time.select("time_id", sale_time.alias("stored_time"))
        joined = self.fact_sales.select("time_id", sale_time).join(
            time_lookup, "time_id", "left"
        )
        mismatches = checkpoint(
            joined.where(~sale_time.eqNullSafe(stored_time)).select(
                "time_id", stored_time
            )
        )
        replacements = materialize_lookup(
            mismatches.distinct().withColumn("differs", lit(True))
        )
        is_match = col("time_id").isNotNull() & col("differs").isNull()
        return (
            self.fact_sales.join(replacements, "time_id", "left")
            .withColumn("sale_time", when(is_match, sale_time).otherwise(stored_time))
            .drop("stored_time", "differs")
        )

    def resolved_facts(self) -> DataFrame:
        """Return `timed_facts` with vendor and product attributes, null for unknown ids."""
        with_vendor = self.timed_facts().join(self.dim_vendor, "vendor_id", "left")
        return with_vendor.join(self.dim_product, "product_id", "left")
