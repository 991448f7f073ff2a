"""Job entry points that take data locations, for use by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.audits.integrity import count_key_violations
from stallbook.maintenance import compaction, corrections
from stallbook.maintenance.summary import open_summary, refresh_summary
from stallbook.plans import migration
from stallbook.plans.cycle import EltCycle
from stallbook.plans.extract import IncrementalExtractor
from stallbook.plans.rebuild import rebuild_from_staging
from stallbook.plans.refresh import Log, refresh
from stallbook.plans.steps import retry_once
from stallbook.plans.store import Store
from stallbook.plans.takeover import adopt_legacy_watermark, read_combined_log
from stallbook.plans.warehouse import Warehouse
from stallbook.registry import discover_queries
from stallbook.reports.analyst_sql import run_sql
from stallbook.reports.dashboard import Dashboard, build_saved_dashboards
from stallbook.reports.filters import SalesFilter
from stallbook.reports.listings import format_for_display
from stallbook.schemas import FEED, SAVED_FILTERS, TILL_LINES, TRANSACTIONS
from stallbook.sources.database import JdbcDatabase, SourceTables
from stallbook.sources.dataset import Dataset, read_parquet
from stallbook.sources.sqlite import SqliteDatabase
from stallbook.sources.staging_lines import read_lines
from stallbook.streaming import live
from stallbook.streaming.loads import (
    start_cycles,
    start_polling,
    start_staging,
    start_star_load,
)
from stallbook.streaming.sinks import (
    TRIGGER_EVERY_MINUTE,
    TRIGGER_AVAILABLE_NOW,
    Trigger,
    read_parquet_stream,
)
from stallbook.streaming.staging_ingest import StagingIngest, read_staging_stream

# As a watermark, this filters out all transactions so a database returns only its catalogs.
MAX_ID = 2**63 - 1
LIVE_REPORTS = {
    "figures": live.DailyKpis,
    "leaderboard": live.Leaderboard,
    "demand": live.ProductDemand,
    "sessions": live.TradingSessions,
}


def open_source(
    spark: SparkSession, source: str, mark: int | None = None
) -> SourceTables | Dataset:
    """Open the log and catalogs from `sqlite:<file>`, a JDBC URL, a store or an input directory.

    Database sources read only transactions above the watermark `mark`, if provided.
    """
    if source.startswith("sqlite:"):
        return SqliteDatabase(spark, source.removeprefix("sqlite:")).tables(mark)
    if source.startswith("jdbc:"):
        return JdbcDatabase(spark, source).tables(mark)
    store = Store(spark, source)
    if store.transactions.exists():
        return SourceTables(
            store.transactions.read(), store.vendors.read(), store.products.read()
        )
    return Dataset(spark, source)


def _read_full_source(
    spark: SparkSession, source: str
) -> tuple[Log, DataFrame, DataFrame]:
    store = Store(spark, source)
    if not source.startswith(("sqlite:", "jdbc:")) and store.transactions.exists():
        return (
            store.transactions.snapshot(),
            store.vendors.read(),
            store.products.read(),
        )
    tables = open_source(spark, source)
    return tables.transactions, tables.vendors, tables.products


def _catalogs(spark: SparkSession, source: str | None) -> tuple[DataFrame, DataFrame]:
    if source is None:
        raise ValueError("this job needs a source for the vendor and product catalogs")
    tables = open_source(spark, source, mark=MAX_ID)
    return tables.vendors, tables.products


def _get_trigger(drain: bool) -> Trigger:
    return TRIGGER_AVAILABLE_NOW if drain else TRIGGER_EVERY_MINUTE


def _create_live_report(
    spark: SparkSession, name: str, target: str, source: str | None = None
) -> live.LiveReport:
    if name == "leaderboard":
        return live.Leaderboard(spark, target, lambda: _catalogs(spark, source)[0])
    return LIVE_REPORTS[name](spark, target)


def setup(spark: SparkSession, source: str, store: str) -> None:
    """Create an operational store if it does not exist and seed its catalogs from a source."""
    Store(spark, store).set_up(*_catalogs(spark, source))


def record(spark: SparkSession, lines: str, store: str) -> DataFrame:
    """Price point-of-sale lines and append them to a store's sales log with sequential ids."""
    return Store(spark, store).record(read_parquet(spark, lines, TILL_LINES))


def extract(
    spark: SparkSession, source: str, staging: str, state: str, after_id: int = 0
) -> dict:
    """Stage transactions above the saved watermark as CSV, then advance the watermark."""
    job = IncrementalExtractor(spark, staging, state)
    job.skip_to(after_id)
    return job.run(
        open_source(spark, source, job.mark()).transactions, unique_ids=True
    )._asdict()


def load(spark: SparkSession, source: str, warehouse: str) -> dict:
    """Load new vendors, products, timestamps and sales from a source into the star schema."""
    return refresh(
        Warehouse(spark, warehouse), *_read_full_source(spark, source)
    )._asdict()


def takeover(
    spark: SparkSession,
    old_staging: str,
    old_mark: str,
    source: str,
    staging: str,
    state: str,
) -> DataFrame:
    """Resume from a legacy extractor's watermark and read the legacy and new files as one log."""
    job = IncrementalExtractor(spark, staging, state)
    adopt_legacy_watermark(job, old_mark)
    extract(spark, source, staging, state)
    return read_combined_log(job, old_staging)


def migrate(spark: SparkSession, old_star: str, source: str, warehouse: str) -> dict:
    """Migrate a corrupt legacy star schema to a new warehouse, keeping keys, then load a source."""
    migration.migrate(Warehouse(spark, warehouse), Dataset(spark, old_star).old_star)
    return load(spark, source, warehouse)


def cycle(spark: SparkSession, source: str, root: str) -> dict:
    """Run one extract and then one load, retrying a failed step once after two minutes."""
    job = EltCycle(spark, root)
    log_entry = job.poll(
        *retry_once(partial(_read_full_source, spark, source), job.retry_delay)
    )
    compaction.compact_when_due(job.warehouse.tables().values())
    return log_entry


def repeat(
    spark: SparkSession,
    source: str,
    root: str,
    landing: str | None = None,
    drain: bool = False,
) -> None:
    """Run the ELT cycle every minute on the source log or on new files in a landing directory."""
    if landing:
        streaming_query = start_cycles(
            read_parquet_stream(spark, landing, TRANSACTIONS),
            EltCycle(spark, root),
            lambda _batch_no: _catalogs(spark, source),
            f"{root}/state/landing",
            _get_trigger(drain),
        )
    else:
        streaming_query = start_polling(
            spark, partial(cycle, spark, source, root), _get_trigger(drain)
        )
    streaming_query.awaitTermination()


def follow(
    spark: SparkSession,
    job: str,
    landing: str,
    target: str,
    source: str | None = None,
    drain: bool = False,
) -> None:
    """Stream files from a landing directory into staging, a star schema or a live report."""
    stream_df = read_parquet_stream(spark, landing, TRANSACTIONS)
    checkpoint_dir = f"{target}/_checkpoint"
    trigger = _get_trigger(drain)
    read_catalogs = partial(_catalogs, spark, source)
    if job == "staging":
        start_staging(stream_df, target, checkpoint_dir, trigger).awaitTermination()
    elif job == "star":
        warehouse = Warehouse(spark, target)
        start_star_load(
            stream_df, warehouse, read_catalogs, checkpoint_dir, trigger
        ).awaitTermination()
    else:
        _create_live_report(spark, job, target, source).start(
            stream_df, trigger
        ).awaitTermination()


def peek(spark: SparkSession, live_report: str, target: str) -> DataFrame:
    """Read a live report as of its last completed micro-batch."""
    return _create_live_report(spark, live_report, target).read()


def ingest(spark: SparkSession, staging: str, target: str, drain: bool = False) -> None:
    """Stream a directory of staging CSV files, storing records and quarantining malformed lines.

    Files must be complete on arrival: lines appended later are not read.
    """
    lines = read_staging_stream(spark, staging)
    StagingIngest(spark, target).start(lines, _get_trigger(drain)).awaitTermination()


def rebuild(spark: SparkSession, staging: str, warehouse: str) -> dict:
    """Load the fact table and time dimension from staging CSV files, tolerating corrupt data."""
    return rebuild_from_staging(
        Warehouse(spark, warehouse), read_lines(spark, staging)
    )._asdict()


def correct(spark: SparkSession, feed: str, warehouse: str) -> DataFrame:
    """Upsert the latest valid delivery of each transaction into the fact table."""
    return corrections.correct(
        Warehouse(spark, warehouse), read_parquet(spark, feed, FEED)
    )


def summarize(spark: SparkSession, warehouse: str) -> DataFrame:
    """Refresh the warehouse's daily vendor summary from the fact table."""
    summary = open_summary(spark, f"{warehouse}/daily_summary")
    refresh_summary(summary, Warehouse(spark, warehouse).fact_sales)
    return summary.read()


def compact(spark: SparkSession, warehouse: str) -> list[str]:
    """Compact the warehouse's small files and list the directories that are no longer in use."""
    tables = Warehouse(spark, warehouse).tables().values()
    for table in tables:
        compaction.compact(table)
    return [path for table in tables for path in table.unused_paths()]


def verify(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count violations of each primary and foreign key in the star schema."""
    return count_key_violations(Warehouse(spark, warehouse).star())


def dashboard(
    spark: SparkSession,
    warehouse: str,
    report: str = "page",
    date_start: date | None = None,
    date_end: date | None = None,
    vendor_ids: Sequence[int] = (),
    product_ids: Sequence[int] = (),
    vendor_names: Sequence[str] = (),
    product_names: Sequence[str] = (),
    with_unknown: bool = False,
    labels: bool = False,
) -> DataFrame:
    """Compute the dashboard page or one of its reports with the given filters."""
    view = Dashboard(
        spark,
        warehouse,
        SalesFilter(date_start, date_end, vendor_ids, product_ids),
        vendor_names=vendor_names,
        product_names=product_names,
        catalogued_only=not with_unknown,
    )
    result = getattr(view, report)()
    return format_for_display(result) if labels else result


def saved(
    spark: SparkSession,
    warehouse: str,
    filters: str,
    filter_id: int | None = None,
    report: str = "page",
) -> DataFrame:
    """Compute the charts for all saved filters, or any report for a single saved filter."""
    saved_filters = read_parquet(spark, filters, SAVED_FILTERS)
    if filter_id is None:
        return build_saved_dashboards(Warehouse(spark, warehouse), saved_filters)
    filter_row = saved_filters.where(saved_filters.filter_id == filter_id).first()
    if filter_row is None:
        raise FileNotFoundError(f"{filters} has no selection {filter_id}")
    return getattr(Dashboard.of_saved(spark, warehouse, filter_row.asDict()), report)()


def sql(
    spark: SparkSession, warehouse: str, text: str, values: Sequence = ()
) -> DataFrame:
    """Run a read-only SQL query against the four star schema tables."""
    return run_sql(Warehouse(spark, warehouse), text, values)


def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return discover_queries()[name](spark, tables)
