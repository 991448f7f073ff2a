"""Queries that run the source readers on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.schemas import LINE_VALUES
from stallbook.sources.dataset import Dataset
from stallbook.sources.sales import with_sale_time
from stallbook.sources.staging_lines import ingest_lines
from stallbook.storage.scratch import create_scratch_folder


def source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its parsed timestamp and a flag for whether it is valid."""
    return with_sale_time(Dataset(spark, data_dir).transactions).select(
        "transaction_id",
        "sale_time",
        "sale_date",
        *LINE_VALUES.names,
        col("sale_time").isNotNull().alias("is_valid"),
    )


def staging_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest corrupt staging files and return the latest typed record for each sale."""
    return ingest_lines(
        Dataset(spark, data_dir).staging_lines, create_scratch_folder(spark, "ingest")
    )
