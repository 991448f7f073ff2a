"""End-to-end queries that run the store, extract and load jobs on a folder of input tables.

Each query builds its tables in a new scratch directory and returns the stored result.
"""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stallbook.functions.clock import distinct_days
from stallbook.functions.measures import revenue
from stallbook.plans.cycle import EltCycle
from stallbook.plans.extract import IncrementalExtractor
from stallbook.plans.load import load
from stallbook.plans.merge import add_catalog_entries
from stallbook.plans.migration import migrate, read_facts_with_origin
from stallbook.plans.rebuild import rebuild_from_staging
from stallbook.plans.refresh import refresh
from stallbook.plans.rejects import quarantine, with_recovered_flag
from stallbook.plans.store import Store, with_catalog_amount
from stallbook.plans.time_dimension import add_times
from stallbook.plans.warehouse import Warehouse
from stallbook.schemas import CLOCK_TIME, LINE_VALUES, TRANSACTIONS
from stallbook.sources.catalogs import catalog_entries
from stallbook.sources.dataset import Dataset
from stallbook.sources.sales import (
    batch_numbers,
    batches,
    filter_by_batch,
    valid_sales,
    with_sale_time,
)
from stallbook.storage.scratch import checkpoint_with_stats, create_scratch_folder
from stallbook.storage.table import Table

FACT_COLUMNS = ("sale_id", "transaction_id", "time_id", "sale_time", *LINE_VALUES.names)


def _create_scratch_extractor(spark: SparkSession) -> IncrementalExtractor:
    root = create_scratch_folder(spark, "extract")
    return IncrementalExtractor(spark, f"{root}/staging", f"{root}/state")


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Return a warehouse in a new scratch directory."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_loaded_warehouse(dataset: Dataset) -> Warehouse:
    """Return a scratch warehouse loaded with the sales log and catalogs of `dataset`."""
    warehouse = create_scratch_warehouse(dataset.spark)
    load(
        warehouse,
        dataset.transactions,
        dataset.vendors,
        dataset.products,
        unique_ids=True,
    )
    return warehouse


def setup_source_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the store with the current catalogs, then each snapshot, and return its catalogs."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, create_scratch_folder(spark, "store")).set_up(
        dataset.vendors, dataset.products
    )
    vendors = dataset.vendor_snapshots
    products = dataset.product_snapshots
    for batch_no in batch_numbers(vendors, products):
        store.set_up(
            filter_by_batch(vendors, batch_no), filter_by_batch(products, batch_no)
        )
    return catalog_entries(store.vendors.read(), store.products.read())


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each till line with its amount at the catalog price, without writing anything."""
    dataset = Dataset(spark, data_dir)
    return with_catalog_amount(dataset.till_lines, dataset.products)


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the till lines to a copy of the log and return them with amounts and new ids."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, create_scratch_folder(spark, "store")).set_up(
        dataset.vendors, dataset.products
    )
    store.import_log(dataset.transactions)
    return store.record(dataset.till_lines)


def extract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sales log twice and return the staged rows. The second run stages nothing."""
    transactions = Dataset(spark, data_dir).transactions
    extractor = _create_scratch_extractor(spark)
    for _ in range(2):
        extractor.run(transactions, unique_ids=True)
    return extractor.staged().drop("from_id")


def _extract_each_batch(spark: SparkSession, data_dir: str) -> IncrementalExtractor:
    extractor = _create_scratch_extractor(spark)
    for batch_no, deliveries in batches(Dataset(spark, data_dir).feed):
        extractor.run(deliveries, batch_no)
    return extractor


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each feed batch and return the staged rows with the batch that staged them."""
    extractor = _extract_each_batch(spark, data_dir)
    runs = extractor.run_log().where(col("row_count") > 0).select("from_id", "batch_no")
    return (
        extractor.staged().join(runs, "from_id").select(*TRANSACTIONS.names, "batch_no")
    )


def extract_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each feed batch and return each run's old watermark, new watermark and row count."""
    return _extract_each_batch(spark, data_dir).run_log()


def extract_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the watermark is saved, retry, and return the staged rows.

    The first run reads one feed batch, the interrupted run two, and the retry all of them.
    """
    feed = Dataset(spark, data_dir).feed
    batch_nos = batch_numbers(feed)
    extractor = _create_scratch_extractor(spark)
    extractor.run(feed.where(col("batch_no").isin(batch_nos[:1])))
    extractor.stage(feed.where(col("batch_no").isin(batch_nos[:2])))
    extractor.run(feed)
    return extractor.staged()


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice and return the facts with dimension attributes. The second load adds nothing."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    for _ in range(2):
        refresh(warehouse, dataset.transactions, dataset.vendors, dataset.products)
    facts = warehouse.star().resolved_facts()
    return facts.select(*FACT_COLUMNS, "vendor_name", "product_name", "price")


def load_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales log, then each feed batch, and return the facts. Keys continue across loads."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    load(warehouse, dataset.transactions, unique_ids=True)
    for _, deliveries in batches(dataset.feed):
        load(warehouse, deliveries)
    return warehouse.star().timed_facts().select(*FACT_COLUMNS)


class _InjectedFailure(Exception):
    """Raised to simulate a failure during a load."""


def _fail_after(last_table: str, written: str) -> None:
    if written == last_table:
        raise _InjectedFailure(written)


def load_star_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a feed load twice, rerun it, and return a daily summary of the star schema."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    load(warehouse, dataset.transactions, unique_ids=True)
    for last_table in ("dim_time", "fact_sales"):
        with suppress(_InjectedFailure):
            load(warehouse, dataset.feed, on_written=partial(_fail_after, last_table))
    load(warehouse, dataset.feed)

    star = warehouse.star()
    daily_time_counts = star.dim_time.groupBy("sale_date").agg(
        count("*").alias("time_rows")
    )
    daily_fact_stats = star.fact_sales.groupBy("sale_date").agg(
        count("*").alias("fact_rows"),
        revenue(),
        F.min("sale_id").alias("min_sale_id"),
        F.max("sale_id").alias("max_sale_id"),
    )
    return daily_time_counts.join(daily_fact_stats, "sale_date", "left").fillna(
        {"fact_rows": 0}
    )


def _load_each_snapshot(dimension: Table, snapshots: DataFrame) -> DataFrame:
    for _, entries in batches(snapshots):
        add_catalog_entries(dimension, entries)
    return dimension.create().read()


def load_dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots and return the vendor dimension, which keeps first-seen values."""
    snapshots = Dataset(spark, data_dir).vendor_snapshots
    return _load_each_snapshot(create_scratch_warehouse(spark).dim_vendor, snapshots)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots and return the product dimension, with first-seen names and prices."""
    snapshots = Dataset(spark, data_dir).product_snapshots
    return _load_each_snapshot(create_scratch_warehouse(spark).dim_product, snapshots)


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed batch and return the time dimension, with keys ordered by load, then time."""
    dim_time = create_scratch_warehouse(spark).dim_time.create()
    for _, deliveries in batches(Dataset(spark, data_dir).feed):
        times = valid_sales(deliveries.select("sold_at"))
        times, stats = checkpoint_with_stats(times, days=distinct_days())
        add_times(dim_time, times, stats.size, stats.days)
    return dim_time.read().select(*CLOCK_TIME.names)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined feed rows with the reject reason and whether a valid copy also arrived."""
    feed = Dataset(spark, data_dir).feed
    rejects = create_scratch_warehouse(spark).rejects
    quarantine(rejects, with_sale_time(feed))
    return with_recovered_flag(rejects.read(), valid_sales(feed)).select(
        "delivery_id", "batch_no", "transaction_id", "sold_at", "reason", "recovered"
    )


def rebuild_star_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from the staging files alone and return its facts."""
    warehouse = create_scratch_warehouse(spark)
    rebuild_from_staging(warehouse, Dataset(spark, data_dir).staging_lines)
    return warehouse.star().timed_facts().select(*FACT_COLUMNS)


def warehouse_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the damaged legacy star schema, backfill from the sales log, and return the facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    migrate(warehouse, dataset.old_star)
    refresh(warehouse, dataset.transactions, dataset.vendors, dataset.products)
    return read_facts_with_origin(warehouse).select(*FACT_COLUMNS, "migrated")


def elt_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one ELT cycle per feed batch, plus a rerun that adds nothing, and return the run log."""
    dataset = Dataset(spark, data_dir)
    cycle = EltCycle(spark, create_scratch_folder(spark, "cycle"))
    sources = (dataset.feed, dataset.vendor_snapshots, dataset.product_snapshots)
    batch_nos = batch_numbers(dataset.feed)
    for batch_no in batch_nos + batch_nos[-1:]:
        cycle.run(*(filter_by_batch(source, batch_no) for source in sources), batch_no)
    return cycle.log()
