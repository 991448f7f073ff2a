"""Queries that run the streaming jobs against a directory of input tables.

Each replays a full table in several micro-batches, with a stop and restart partway through, and
returns the job's stored output once all input has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.plans.cycle import EltCycle
from stallbook.plans.ledger import late_arrivals_by_day, open_ledger
from stallbook.plans.queries import FACT_COLUMNS, create_scratch_warehouse
from stallbook.sources.dataset import Dataset
from stallbook.sources.sales import filter_by_batch
from stallbook.sources.staging_csv import read_staged
from stallbook.storage.scratch import create_scratch_folder
from stallbook.streaming.live import (
    DailyKpis,
    Leaderboard,
    ProductDemand,
    TradingSessions,
)
from stallbook.streaming.loads import (
    start_cycles,
    start_ledger,
    start_staging,
    start_star_load,
)
from stallbook.streaming.replay import StartJob, increment_by_id_range, replay


def _replay_log(dataset: Dataset, start_job: StartJob) -> None:
    replay(dataset.transactions, increment_by_id_range(dataset.transactions), start_job)


def _replay_feed(dataset: Dataset, start_job: StartJob) -> None:
    replay(dataset.feed, col("batch_no"), start_job)


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales log to staging CSV files exactly once and return the staged rows."""
    staging_dir = create_scratch_folder(spark, "staging")
    checkpoint = create_scratch_folder(spark, "progress")
    _replay_log(
        Dataset(spark, data_dir),
        lambda stream, trigger: start_staging(stream, staging_dir, checkpoint, trigger),
    )
    return read_staged(spark, staging_dir)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into a star schema and return all facts with vendor and product names."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark).create()
    checkpoint = create_scratch_folder(spark, "progress")
    catalogs = (dataset.vendors, dataset.products)
    _replay_log(
        dataset,
        lambda stream, trigger: start_star_load(
            stream, warehouse, lambda: catalogs, checkpoint, trigger, unique_ids=True
        ),
    )
    return (
        warehouse.star()
        .resolved_facts()
        .select(*FACT_COLUMNS, "vendor_name", "product_name")
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated daily sales from a feed with late, replayed and corrected rows."""
    ledger = open_ledger(spark, create_scratch_folder(spark, "ledger"))
    checkpoint = create_scratch_folder(spark, "progress")
    _replay_feed(
        Dataset(spark, data_dir),
        lambda stream, trigger: start_ledger(stream, ledger, checkpoint, trigger),
    )
    return late_arrivals_by_day(ledger.read())


def elt_scheduled_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ELT service over the feed and return its cycle log.

    An outage's backlog runs as one cycle. Each cycle uses its latest batch's catalog snapshots.
    """
    dataset = Dataset(spark, data_dir)
    cycle = EltCycle(spark, create_scratch_folder(spark, "cycle"))
    checkpoint = create_scratch_folder(spark, "progress")

    def get_catalogs(batch_no: int) -> tuple[DataFrame, DataFrame]:
        return filter_by_batch(dataset.vendor_snapshots, batch_no), filter_by_batch(
            dataset.product_snapshots, batch_no
        )

    _replay_feed(
        dataset,
        lambda stream, trigger: start_cycles(
            stream, cycle, get_catalogs, checkpoint, trigger
        ),
    )
    return cycle.log()


def stream_kpi_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four daily KPIs, computed incrementally from the sales stream."""
    kpis = DailyKpis(spark, create_scratch_folder(spark, "figures"))
    _replay_log(Dataset(spark, data_dir), kpis.start)
    return kpis.read()


def stream_vendor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten vendors by revenue, computed from the sales stream."""
    dataset = Dataset(spark, data_dir)
    leaderboard = Leaderboard(
        spark, create_scratch_folder(spark, "leaderboard"), lambda: dataset.vendors
    )
    _replay_log(dataset, leaderboard.start)
    return leaderboard.read()


def stream_product_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sales in 60-minute windows sliding every 30 minutes, to guide restocking."""
    demand = ProductDemand(spark, create_scratch_folder(spark, "demand"))
    _replay_log(Dataset(spark, data_dir), demand.start)
    return demand.read()


def stream_vendor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's trading sessions, which show opening hours and outages."""
    sessions = TradingSessions(spark, create_scratch_folder(spark, "sessions"))
    _replay_log(Dataset(spark, data_dir), sessions.start)
    return sessions.read()
