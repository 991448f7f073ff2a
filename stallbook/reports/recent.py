"""The most recent sales by load order, which may differ from event-time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, expr

from stallbook.operators.selection import (
    top_n_rows,
    prefilter_top_candidates,
    top_per_group,
)
from stallbook.reports.filters import NO_FILTER, SalesFilter
from stallbook.sources.catalogs import with_catalog_names
from stallbook.storage.scratch import checkpoint_with_stats

RECENT_SALES = 20
CANDIDATE_MARGIN = 180
RECEIPT_COLUMNS = (
    "transaction_id",
    "sale_time",
    "vendor_name",
    "product_name",
    "quantity",
    "amount",
)


def latest_sales(
    sales: DataFrame,
    vendors: DataFrame,
    products: DataFrame,
    sales_filter: SalesFilter = NO_FILTER,
    *,
    load_order: Sequence[str] = ("sale_id",),
    size: int = RECENT_SALES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest `size` catalogued sales per `by` group; `row_no` 1 was loaded last.

    Sales with an unknown vendor or product do not count toward `size`. To avoid shuffling all
    sales, only the latest `size + CANDIDATE_MARGIN` per group are joined to the catalogs. Falls
    back to joining all filtered sales if any group has more unmatched rows than the margin.
    """

    def get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
        if by:
            return top_per_group(df, by, list(map(desc, load_order)), limit, "row_no")
        return top_n_rows(df, load_order, limit, "row_no")

    filtered = sales_filter.apply(sales)
    candidate_limit = size + CANDIDATE_MARGIN
    pruned = (
        prefilter_top_candidates(filtered, by, load_order[0], candidate_limit)
        if by
        else filtered
    )
    candidates, stats = checkpoint_with_stats(
        _join_catalogs(
            get_latest_rows(pruned, candidate_limit).drop("row_no"), vendors, products
        ),
        unknown=count_if("unknown"),
    )
    groups_over_margin = (
        candidates.where("unknown")
        .groupBy(*by)
        .count()
        .where(col("count") > CANDIDATE_MARGIN)
    )
    if stats.unknown <= CANDIDATE_MARGIN or groups_over_margin.isEmpty():
        matched_sales = candidates.where("NOT unknown")
    else:
        matched_sales = with_catalog_names(filtered, vendors, products)
    return get_latest_rows(matched_sales, size).select(*by, "row_no", *RECEIPT_COLUMNS)


def _join_catalogs(
    sales: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Left-join vendor and product names, flagging sales missing either entry as `unknown`."""
    product_names = products.selectExpr(
        "product_id", "product_name", "true AS has_product"
    )
    vendor_names = vendors.selectExpr("vendor_id", "vendor_name", "true AS has_vendor")
    return (
        sales.join(product_names, "product_id", "left")
        .join(vendor_names, "vendor_id", "left")
        .withColumn("unknown", expr("has_product IS NULL OR has_vendor IS NULL"))
    )
