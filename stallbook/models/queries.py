"""Entry points that fit each model on a directory of input tables.

Predictive models are trained on sales before a fixed cutoff date and evaluated on later sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.models import (
    expected_sales,
    forecast,
    menu_sets,
    name_clusters,
    pricing,
    recommendations,
    segments,
)
from stallbook.sources.dataset import Dataset

HOLD_OUT_FROM = date(2024, 3, 4)
HOLD_OUT_MENUS_FROM = date(2024, 2, 1)


def vendor_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate vendors and report each cluster's total revenue."""
    dataset = Dataset(spark, data_dir)
    return name_clusters.clusters(dataset.vendors, dataset.sales)


def vendor_day_expected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's daily sales to those expected from its volume and the day's traffic."""
    return expected_sales.compute_expected_daily_sales(Dataset(spark, data_dir).sales)


def frequent_menu_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs and triples often sold on the same day, for planning supply bundles."""
    dataset = Dataset(spark, data_dir)
    return menu_sets.find_frequent_itemsets(dataset.sales, dataset.products)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily sales per product for a two-week holdout period."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_demand(dataset.sales, dataset.products, HOLD_OUT_FROM)


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into four segments by their hourly sales distribution."""
    dataset = Dataset(spark, data_dir)
    return segments.segment_by_time_of_day(dataset.sales, dataset.vendors)


def menu_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per vendor and flag those it sold in the holdout period."""
    dataset = Dataset(spark, data_dir)
    return recommendations.evaluate_recommendations(
        dataset.sales, dataset.vendors, dataset.products, HOLD_OUT_MENUS_FROM
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the quantity per sale responds to the unit price for each product."""
    dataset = Dataset(spark, data_dir)
    return pricing.estimate_elasticities(dataset.sales, dataset.products)


def estimate_missing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sale amounts, along with held-out amounts for validation."""
    return pricing.impute_amounts(Dataset(spark, data_dir).sales, HOLD_OUT_FROM)
