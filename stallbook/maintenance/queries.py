"""End-to-end maintenance jobs that run on a directory of input tables.

Each job builds its tables in a new scratch directory and returns the stored result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, input_file_name

from stallbook.functions.measures import revenue
from stallbook.maintenance.compaction import compact
from stallbook.maintenance.corrections import correct, with_outcome
from stallbook.maintenance.history import merge_snapshot, open_history
from stallbook.maintenance.summary import open_summary, refresh_summary
from stallbook.plans.ledger import open_ledger, record_arrivals
from stallbook.plans.load import load
from stallbook.plans.queries import create_scratch_warehouse
from stallbook.plans.steps import run_concurrently
from stallbook.schemas import SALE
from stallbook.sources.catalogs import to_catalog_entries
from stallbook.sources.dataset import Dataset
from stallbook.sources.sales import batches
from stallbook.storage.scratch import create_scratch_folder


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily vendor summary after each feed batch and return the final table."""
    ledger = open_ledger(spark, create_scratch_folder(spark, "ledger"))
    summary = open_summary(spark, create_scratch_folder(spark, "summary"))
    for _, batch_df in batches(Dataset(spark, data_dir).feed):
        record_arrivals(ledger, batch_df)
        refresh_summary(summary, ledger)
    return summary.read()


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales facts after upserting the latest feed record for each transaction."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    load(warehouse, dataset.transactions, unique_ids=True)
    previous_snapshot = warehouse.fact_sales.snapshot()
    changes = correct(warehouse, dataset.feed)
    labelled_facts = with_outcome(
        warehouse.fact_sales.read(), changes, previous_snapshot
    )
    return labelled_facts.select(*SALE.names, "outcome", "previous_amount")


def _build_history(snapshots: DataFrame, catalog: str) -> DataFrame:
    spark = snapshots.sparkSession
    history = open_history(spark, create_scratch_folder(spark, "history"))
    for batch_no, batch_df in batches(snapshots):
        merge_snapshot(history, to_catalog_entries(batch_df, catalog), batch_no)
    return history.read().select(
        "catalog", "entry_id", "from_batch", "to_batch", "name", "price"
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each vendor and product with its effective batch range."""
    dataset = Dataset(spark, data_dir)
    vendor_history, product_history = run_concurrently(
        spark,
        partial(_build_history, dataset.vendor_snapshots, "vendor"),
        partial(_build_history, dataset.product_snapshots, "product"),
    )
    return vendor_history.unionByName(product_history)


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each feed batch, compact the table, and return daily totals and file counts."""
    ledger = open_ledger(spark, create_scratch_folder(spark, "ledger"), by_day=True)
    for _, batch_df in batches(Dataset(spark, data_dir).feed):
        record_arrivals(ledger, batch_df)
    stats_before = compact(ledger).selectExpr(
        "date(partition) AS sale_date", "files_before"
    )
    stats_after = (
        ledger.read()
        .withColumn("file", input_file_name())
        .groupBy("sale_date")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("transaction_id").alias("transaction_ids"),
            revenue(),
            count_distinct("file").alias("files_after"),
        )
    )
    return stats_after.join(stats_before, "sale_date").select(
        "sale_date",
        "fact_rows",
        "transaction_ids",
        "revenue",
        "files_before",
        "files_after",
    )
