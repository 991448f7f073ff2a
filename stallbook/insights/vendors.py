"""Vendor performance reports.

Every report pre-aggregates the sales. A vendor's window partition therefore holds at most one
row per hour of the week or per calendar week, regardless of the vendor's sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    desc,
    first,
    hour,
    row_number,
    struct,
    unix_date,
    when,
)

from stallbook.functions.measures import (
    coalesce_zero,
    safe_divide,
    revenue,
    subtotals,
    total_transactions,
    aggregate_subtotals,
)
from stallbook.operators.ordering import with_running_aggregates
from stallbook.operators.selection import top_per_group
from stallbook.reports.revenue import pair_totals
from stallbook.storage.scratch import checkpoint


def build_scorecards(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute summary metrics, first and last sale, and best day per vendor, even with no sales."""
    grains = [["vendor_id", "sale_date"], ["vendor_id", "product_id"]]
    aggregates = sales.groupingSets(grains, "vendor_id", "sale_date", "product_id").agg(
        *subtotals(),
        F.min("sale_time").alias("first"),
        F.max("sale_time").alias("last"),
    )
    # Product-level rows are only counted. Null their measures to avoid double counting sales.
    is_daily_row = col("sale_date").isNotNull()
    aggregates = aggregates.withColumns(
        {
            name: when(is_daily_row, col(name))
            for name in ("sales", "priced_sales", "amount")
        }
    )
    day_sort_key = when(col("amount").isNotNull(), struct(-col("amount"), "sale_date"))
    scorecards = aggregates.groupBy("vendor_id").agg(
        *aggregate_subtotals(),
        count("product_id").alias("products_sold"),
        count("sale_date").alias("trading_days"),
        F.min("first").alias("first_sale"),
        F.max("last").alias("last_sale"),
        F.min(day_sort_key)["sale_date"].alias("best_day"),
    )
    non_metric_cols = ("vendor_id", "first_sale", "last_sale", "best_day")
    zero_filled = {
        name: coalesce_zero(name)
        for name in scorecards.columns
        if name not in non_metric_cols
    }
    return vendors.join(scorecards, "vendor_id", "left").withColumns(zero_filled)


def compute_peak_hours(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Aggregate each catalogued vendor's sales by weekday (Monday = 1) and hour; flag the peak."""
    weekday = (F.weekday("sale_date") + 1).alias("weekday")
    hourly = sales.groupBy("vendor_id", weekday, hour("sale_time").alias("hour")).agg(
        total_transactions(), revenue()
    )
    transaction_count = col("total_transactions")
    vendor_window = Window.partitionBy("vendor_id")
    rank_window = vendor_window.orderBy(transaction_count.desc(), "weekday", "hour")
    return hourly.join(vendors, "vendor_id", "left_semi").withColumns(
        {
            "share_of_sales": transaction_count
            / F.sum(transaction_count).over(vendor_window),
            "is_peak": row_number().over(rank_window) == 1,
        }
    )


def get_top_products(
    sales: DataFrame, vendors: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each vendor's `top_n` catalogued products by revenue, with their revenue share."""
    pairs = pair_totals(sales.dropna(subset=["amount"])).join(
        products, "product_id", "left_semi"
    )
    vendor_revenue = pairs.groupBy("vendor_id").agg(F.sum("revenue").alias("takings"))
    share = when(col("takings") > 0, safe_divide(col("revenue"), col("takings")))
    return (
        top_per_group(
            pairs, ["vendor_id"], [desc("revenue"), "product_id"], top_n, "rank_no"
        )
        .join(vendor_revenue, "vendor_id")
        .join(vendors.select("vendor_id"), "vendor_id")
        .join(products, "product_id")
        .withColumn("revenue_share", share)
        .select(
            "vendor_id",
            "rank_no",
            "product_id",
            "product_name",
            "revenue",
            "revenue_share",
        )
    )


def rank_vendors_by_week(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Rank catalogued vendors by weekly revenue. Weeks start on Monday and ties share a rank."""
    week_start = date_sub("sale_date", F.weekday("sale_date")).alias("week_start")
    totals = (
        sales.dropna(subset=["amount"]).groupBy(week_start, "vendor_id").agg(revenue())
    )
    weekly = checkpoint(totals.join(vendors.select("vendor_id"), "vendor_id"))

    revenue_counts = weekly.groupBy("week_start", "revenue").count()
    ranks = with_running_aggregates(
        revenue_counts, [desc("revenue")], ["count"], by=["week_start"]
    ).select(
        "week_start", "revenue", (coalesce_zero("count_before") + 1).alias("rank_no")
    )
    previous_week_window = (
        Window.partitionBy("vendor_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    rank_gain = first("rank_no").over(previous_week_window) - col("rank_no")
    return weekly.join(ranks, ["week_start", "revenue"]).select(
        "week_start",
        "vendor_id",
        "revenue",
        "rank_no",
        rank_gain.alias("places_gained"),
    )
