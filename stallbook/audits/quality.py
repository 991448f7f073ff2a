"""Data quality checks for the sales log and its catalog references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from stallbook.functions.measures import (
    coalesce_zero,
    safe_divide,
    revenue,
    total_transactions,
)
from stallbook.sources.catalogs import catalog_entries, explode_by_catalog
from stallbook.sources.sales import with_sale_time

EXPECTED_QUANTITY_RANGE = (1, 5)


def profile_data_quality(
    transactions: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the count and fraction of rows that fail each check in a single scan."""
    row_checks = {
        "id_not_positive": col("transaction_id") <= 0,
        "time_null": col("sold_at").isNull(),
        "time_invalid": col("sold_at").isNotNull() & col("sale_time").isNull(),
        "vendor_null": col("vendor_id").isNull(),
        "product_null": col("product_id").isNull(),
        "quantity_null": col("quantity").isNull(),
        "amount_null": col("amount").isNull(),
        "quantity_out_of_range": ~col("quantity").between(*EXPECTED_QUANTITY_RANGE),
        "amount_negative": col("amount") < 0,
    }
    # Pre-aggregate by vendor and product to avoid joining every row to the catalogs.
    counts = (
        with_sale_time(transactions)
        .groupBy("vendor_id", "product_id")
        .agg(
            count("*").alias("all_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in row_checks.items()
            ),
        )
    )
    for catalog, entries in (("product", products), ("vendor", vendors)):
        join_key = f"{catalog}_id"
        is_unknown = col(join_key).isNotNull() & col("listed").isNull()
        counts = (
            counts.join(
                entries.select(join_key, lit(True).alias("listed")), join_key, "left"
            )
            .withColumn(f"{catalog}_unknown", when(is_unknown, col("all_rows")))
            .drop(join_key, "listed")
        )
    totals = counts.agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in counts.columns)
    )
    failure_rate = coalesce_zero(
        safe_divide(col("failed_rows"), col("all_rows"))
    ).alias("failed_share")
    checks = totals.unpivot("all_rows", None, "check_name", "failed_rows")
    return checks.select("check_name", "failed_rows", failure_rate)


def find_orphan_keys(
    sales: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize sales for each vendor or product id missing from its catalog, including null."""
    sales_by_key = (
        explode_by_catalog(sales)
        .groupBy("catalog", "entry_id")
        .agg(
            total_transactions(),
            revenue(),
            F.min("sale_time").alias("first_sale"),
            F.max("sale_time").alias("last_sale"),
        )
    )
    return sales_by_key.join(
        catalog_entries(vendors, products), ["catalog", "entry_id"], "left_anti"
    )


def drift(entries: DataFrame) -> DataFrame:
    """Return one catalog's entries whose first version is changed or absent in the latest snapshot.

    The insert-only dimension stores the first version, so its rows for these entries are stale.
    """
    latest_batch_no = entries.agg(F.max("batch_no")).scalar()
    version = struct("name", "price")
    entry_versions = entries.groupBy("catalog", "entry_id").agg(
        min_by(version, "batch_no").alias("stored"),
        max_by(version, "batch_no").alias("latest"),
        F.max("batch_no").alias("last_seen"),
    )
    current = col("current")
    return (
        entry_versions.withColumn(
            "current", when(col("last_seen") == latest_batch_no, col("latest"))
        )
        .where(~current.eqNullSafe(col("stored")))
        .select(
            "catalog",
            "entry_id",
            when(current.isNull(), "removed").otherwise("changed").alias("drift"),
            col("stored.name").alias("stored_name"),
            col("current.name").alias("current_name"),
            col("stored.price").alias("stored_price"),
            col("current.price").alias("current_price"),
        )
    )
