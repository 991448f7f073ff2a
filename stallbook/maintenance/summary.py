"""An incrementally refreshed summary of a fact table, aggregated by day and vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stallbook.functions.clock import distinct_days
from stallbook.functions.measures import sums
from stallbook.schemas import DATE, INT, LONG, MONEY_TOTAL, schema_of
from stallbook.sources.sales import batch_no_column
from stallbook.storage.scratch import checkpoint_with_stats
from stallbook.storage.table import Table, partition_of

DAILY_SUMMARY_SCHEMA = schema_of(
    sale_date=DATE,
    vendor_id=LONG,
    total_transactions=LONG,
    units=LONG,
    revenue=MONEY_TOTAL,
    last_batch_no=INT,
)


def open_summary(spark: SparkSession, location: str) -> Table:
    """Open the summary table at `location`, creating it if it does not exist."""
    return Table(spark, location, DAILY_SUMMARY_SCHEMA, "sale_date").create()


def refresh_summary(summary: Table, facts: Table) -> None:
    """Incrementally refresh `summary` from `facts` (the ledger or the star schema fact table).

    The summary records the last fact table version it processed, so only newer facts are read
    and merged into their date partitions. Fact partitions that have since been corrected or
    compacted are fully reaggregated. All other dates are left untouched.
    """
    summary_snapshot = summary.snapshot()
    current_facts = facts.snapshot()
    previous_facts = facts.snapshot(summary_snapshot.notes.get("fact_version", 1))
    if previous_facts.folders == current_facts.folders:
        return

    rewritten = set(map(partition_of, previous_facts.folders - current_facts.folders))
    stale_days = (
        set(summary_snapshot.partitions)
        if rewritten and not facts.partition_by
        else rewritten
    )
    pending_facts = current_facts.read_folders(
        (current_facts.folders - previous_facts.folders)
        | current_facts.folders_of(rewritten)
    )
    increments, stats = checkpoint_with_stats(
        _aggregate_by_day_and_vendor(_as_summary_rows(pending_facts)),
        days=distinct_days(),
    )
    appended_days = set(stats.days) - stale_days
    rows_merged = summary_snapshot.notes.get("rows_merged", 0) + stats.size
    summary_snapshot.commit(
        _aggregate_by_day_and_vendor(
            summary_snapshot.read(appended_days).unionByName(increments)
        ),
        replacing=summary_snapshot.folders_of(appended_days | stale_days),
        notes={"fact_version": current_facts.version, "rows_merged": rows_merged},
        at_most=rows_merged,
    )


def _as_summary_rows(facts: DataFrame) -> DataFrame:
    return facts.select(
        "sale_date",
        "vendor_id",
        lit(1).alias("total_transactions"),
        col("quantity").alias("units"),
        col("amount").alias("revenue"),
        batch_no_column(facts).alias("last_batch_no"),
    )


def _aggregate_by_day_and_vendor(df: DataFrame) -> DataFrame:
    return df.groupBy("sale_date", "vendor_id").agg(
        *sums("total_transactions", "units", "revenue"),
        F.max("last_batch_no").alias("last_batch_no"),
    )
