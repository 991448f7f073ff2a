"""Migrate a legacy star schema with unenforced keys into a consistent warehouse.

Valid fact and time rows keep their surrogate keys, so existing references remain correct. Later
loads continue from the largest legacy key, even if its row was rejected. Like a load, the migration
commits one table at a time, facts last, and can safely be rerun after an interruption.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    to_date,
    when,
    zeroifnull,
)

from stallbook.functions.measures import total_revenue
from stallbook.operators.joins import materialize_lookup
from stallbook.plans.load import build_catalog_steps
from stallbook.plans.loaded_ids import sync_loaded_ids
from stallbook.plans.steps import run_concurrently
from stallbook.plans.time_dimension import with_calendar_columns
from stallbook.plans.warehouse import Warehouse, build_fact_metadata
from stallbook.schemas import LEGACY_FACTS, TEXT, schema_of
from stallbook.sources.dataset import LegacyStar
from stallbook.sources.sales import valid_sales
from stallbook.storage.scratch import checkpoint, checkpoint_with_stats
from stallbook.storage.table import Snapshot, Table

LAST_LEGACY_KEY = "last_old_key"


class WarehouseInUseError(ValueError):
    """Raised when the target warehouse has already assigned its own surrogate keys."""


def left_behind(warehouse: Warehouse) -> Table:
    """Return the quarantine table of rejected legacy facts, each with a `reason`."""
    schema = schema_of(LEGACY_FACTS, reason=TEXT)
    return Table(warehouse.spark, f"{warehouse.location}/left_behind", schema)


def migrate(warehouse: Warehouse, legacy: LegacyStar) -> None:
    """Copy the valid rows of the `legacy` star schema into a new warehouse. Idempotent."""
    facts = warehouse.create().fact_sales.snapshot()
    dim_time = warehouse.dim_time.snapshot()
    if LAST_LEGACY_KEY in facts.notes:
        return
    if facts.folders or (dim_time.folders and LAST_LEGACY_KEY not in dim_time.notes):
        raise WarehouseInUseError(
            f"{warehouse.location} is loaded already; migrate into a new one"
        )

    times = _valid_time_keys(legacy.times)
    is_valid = col("reason").isNull()
    checked_df, stats = checkpoint_with_stats(
        _validate_legacy_facts(legacy.facts, times),
        kept=count_if(is_valid),
        highest_id=zeroifnull(F.max(when(is_valid, col("transaction_id")))),
    )
    valid_df = checked_df.where(is_valid)
    quarantine = left_behind(warehouse).create().snapshot()
    (revenue,), key_metadata, *_ = run_concurrently(
        warehouse.spark,
        valid_df.agg(total_revenue()).first,
        partial(_build_key_metadata, legacy.facts, "sale_id", stats.kept),
        partial(
            quarantine.commit, checked_df.where(~is_valid), replacing=quarantine.folders
        ),
        partial(_migrate_dim_time, dim_time, times, legacy.times),
        *build_catalog_steps(warehouse, legacy.vendors, legacy.products),
    )
    metadata = (
        build_fact_metadata(facts, stats.kept, revenue, stats.highest_id) | key_metadata
    )
    facts.commit(
        valid_df.withColumn("time_id", col("stored_id")),
        notes=metadata,
        at_most=stats.kept,
    )
    sync_loaded_ids(warehouse.loaded_ids, warehouse.fact_sales.snapshot())


def read_facts_with_origin(warehouse: Warehouse) -> DataFrame:
    """Read all facts joined to the time dimension, with a `migrated` flag."""
    star = warehouse.star()
    last_legacy_key = star.snapshots["fact_sales"].notes[LAST_LEGACY_KEY]
    return star.timed_facts().withColumn("migrated", col("sale_id") <= last_legacy_key)


def _valid_time_keys(old_times: DataFrame) -> DataFrame:
    """Return each `time_id` with exactly one `sale_time`, and that time's lowest id as `stored_id`."""
    valid_df = checkpoint(
        valid_sales(old_times.dropna())
        .groupBy("time_id")
        .agg(F.min("sale_time").alias("sale_time"), F.max("sale_time").alias("latest"))
        .where(col("sale_time") == col("latest"))
        .drop("latest")
    )
    stored_id = coalesce("lowest", "time_id").alias("stored_id")
    duplicates_df = _min_per_duplicate_key(valid_df, "sale_time", "time_id")
    return valid_df.join(duplicates_df, "sale_time", "left").select(
        "time_id", "sale_time", stored_id
    )


def _min_per_duplicate_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the minimum of `value_col` as `lowest` for each duplicated key."""
    key_stats_df = df.groupBy(key).agg(
        F.min(value_col).alias("lowest"), count("*").alias("rows")
    )
    return materialize_lookup(key_stats_df.where(col("rows") > 1).drop("rows"))


def _validate_legacy_facts(legacy_facts: DataFrame, times: DataFrame) -> DataFrame:
    """Return distinct legacy facts with their sale time and a rejection `reason` (null if valid)."""
    distinct_df = checkpoint(legacy_facts.select(*LEGACY_FACTS.names).distinct())
    rejection_reason = (
        when(col("transaction_id").isNull(), "no_transaction_id")
        .when(col("sale_time").isNull(), "no_usable_time")
        .when(col("sale_id").isNull(), "no_sale_id")
        .when(col("lowest").isNotNull(), "shared_sale_id")
    )
    checked_df = checkpoint(
        distinct_df.join(
            _min_per_duplicate_key(distinct_df, "sale_id", "sale_id"), "sale_id", "left"
        )
        .join(times, "time_id", "left")
        .withColumns({"reason": rejection_reason, "sale_date": to_date("sale_time")})
        .drop("lowest")
    )
    duplicates_df = _min_per_duplicate_key(
        checked_df.where("reason IS NULL"), "transaction_id", "sale_id"
    )
    duplicate_reason = when(col("sale_id") > col("lowest"), "repeated_transaction")
    joined_df = checked_df.join(duplicates_df, "transaction_id", "left")
    return joined_df.withColumn("reason", coalesce("reason", duplicate_reason)).drop(
        "lowest"
    )


def _build_key_metadata(old_rows: DataFrame, key: str, kept: int) -> dict:
    (max_key,) = old_rows.agg(greatest(F.max(key), lit(0))).first()
    return {"rows": kept, "skipped_keys": max_key - kept, LAST_LEGACY_KEY: max_key}


def _migrate_dim_time(
    dim_time: Snapshot, times: DataFrame, old_times: DataFrame
) -> None:
    if LAST_LEGACY_KEY not in dim_time.notes:
        canonical_df = times.where(col("time_id") == col("stored_id"))
        metadata = _build_key_metadata(old_times, "time_id", canonical_df.count())
        partitioned_df = with_calendar_columns(
            canonical_df.repartitionByRange("sale_time")
        )
        dim_time.commit(partitioned_df, notes=metadata, arranged=True)
