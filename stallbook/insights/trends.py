"""Revenue trends over time and revenue concentration across vendor-product pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, unix_date

from stallbook.functions.clock import distinct_days
from stallbook.functions.literals import days_literal
from stallbook.functions.measures import (
    active_vendors,
    coalesce_zero,
    safe_divide,
    revenue,
    subtotals,
    sums,
    aggregate_subtotals,
)
from stallbook.operators.ordering import with_running_aggregates
from stallbook.operators.periods import aggregate_by_hour, aggregate_by_period
from stallbook.reports.revenue import pair_totals
from stallbook.schemas import MONEY_TOTAL
from stallbook.sources.catalogs import filter_catalogued
from stallbook.storage.scratch import checkpoint_with_stats


def compute_calendar_rollup(sales: DataFrame) -> DataFrame:
    """Compute summary metrics for each hour, day, month and year that has sales.

    The grand total row is always present. The vendor-hour aggregate has nearly as many rows as
    the input, so the coarser grains are rolled up from the vendor-day aggregate.
    """
    hour = F.hour("sale_time").alias("hour")
    hourly = sales.groupBy("sale_date", hour, "vendor_id").agg(*subtotals())
    daily = hourly.groupBy("sale_date", "vendor_id").agg(
        *sums("sales", "priced_sales", "amount")
    )
    hour_totals = aggregate_by_hour(
        hourly, *aggregate_subtotals(), count("vendor_id").alias("active_vendors")
    )
    period_totals = aggregate_by_period(
        daily, ["day", "month", "year"], *aggregate_subtotals(), active_vendors()
    )
    return period_totals.unionByName(hour_totals)


def compute_product_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue for every product and trading date, with rolling 7-day and running totals.

    A trading date is a date with at least one sale of any product. `week_change` is null if the
    date seven days earlier is not a trading date.
    """
    daily, stats = checkpoint_with_stats(
        sales.groupBy("product_id", "sale_date").agg(revenue()), days=distinct_days()
    )
    # The number of calendar days bounds both this literal and each product's window partition.
    trading_dates = days_literal(stats.days)
    series = (
        products.select("product_id", explode(trading_dates).alias("sale_date"))
        .join(daily, ["product_id", "sale_date"], "left")
        .withColumn("revenue", coalesce_zero("revenue"))
    )
    product_window = Window.partitionBy("product_id").orderBy(unix_date("sale_date"))

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return F.sum("revenue").over(
            product_window.rangeBetween(start_offset, end_offset)
        )

    return series.withColumns(
        {
            "revenue_7d": sum_revenue_between(-6, 0),
            "revenue_to_date": sum_revenue_between(Window.unboundedPreceding, 0),
            "week_change": (col("revenue") - sum_revenue_between(-7, -7)).cast(
                MONEY_TOTAL
            ),
        }
    )


def compute_revenue_concentration(
    sales: DataFrame, vendors: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute cumulative revenue over catalogued vendor-product pairs with positive revenue."""
    pairs = filter_catalogued(pair_totals(sales), vendors, products).where(
        col("revenue") > 0
    )
    sort_keys = [desc("revenue"), "vendor_id", "product_id"]
    cumulative = (coalesce_zero("revenue_before") + col("revenue")).cast(MONEY_TOTAL)
    return with_running_aggregates(
        pairs.withColumn("pairs", lit(1)), sort_keys, ["pairs", "revenue"]
    ).select(
        "vendor_id",
        "product_id",
        "revenue",
        (coalesce_zero("pairs_before") + 1).alias("rank_no"),
        cumulative.alias("cumulative_revenue"),
        safe_divide(cumulative, col("revenue_total")).alias("cumulative_share"),
    )
