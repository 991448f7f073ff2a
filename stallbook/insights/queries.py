"""Query entry points that run the insight reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.insights import trends, vendors
from stallbook.sources.dataset import Dataset


def vendor_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics, first and last sale, and best day for each catalogued vendor."""
    dataset = Dataset(spark, data_dir)
    return vendors.build_scorecards(dataset.sales, dataset.vendors)


def vendor_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each vendor's sales by weekday and hour and flag the peak, for staff planning."""
    dataset = Dataset(spark, data_dir)
    return vendors.compute_peak_hours(dataset.sales, dataset.vendors)


def top_products_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's top three products by revenue, with their revenue share."""
    dataset = Dataset(spark, data_dir)
    return vendors.get_top_products(dataset.sales, dataset.vendors, dataset.products)


def weekly_vendor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by weekly revenue, with the week-over-week change in rank."""
    dataset = Dataset(spark, data_dir)
    return vendors.rank_vendors_by_week(dataset.sales, dataset.vendors)


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up summary metrics by hour, day, month and year, with a grand total."""
    return trends.compute_calendar_rollup(Dataset(spark, data_dir).sales)


def product_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily product revenue with 7-day sum, running total and weekly change."""
    dataset = Dataset(spark, data_dir)
    return trends.compute_product_trend(dataset.sales, dataset.products)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue (Pareto) curve over vendor-product pairs."""
    dataset = Dataset(spark, data_dir)
    return trends.compute_revenue_concentration(
        dataset.sales, dataset.vendors, dataset.products
    )
