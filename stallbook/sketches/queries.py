"""Entry points that run the approximate reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.sketches import distinct, sampling, tickets
from stallbook.sources.dataset import Dataset
from stallbook.storage.scratch import write_scratch_table


def approx_active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vendors and timestamps per day, month and overall from stored sketches."""
    sketches = distinct.daily_sketches(Dataset(spark, data_dir).sales)
    return distinct.estimate_distinct_counts(
        write_scratch_table(sketches, "daily-sketches")
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile ticket amounts for each vendor."""
    return tickets.ticket_percentiles(Dataset(spark, data_dir).sales)


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor-product pairs that account for at least 0.1% of sales."""
    return tickets.frequent_pairs(Dataset(spark, data_dir).sales)


def approx_revenue_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily revenue from a stored 10% sample."""
    sales = Dataset(spark, data_dir).sales
    sample = write_scratch_table(sampling.draw_sample(sales), "sample")
    return sampling.estimate_daily_revenue(sample, sales)
