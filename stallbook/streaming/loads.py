"""Streaming jobs for the extract step, the load step and the full ELT cycle."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.maintenance.compaction import compact_when_due
from stallbook.plans.cycle import EltCycle
from stallbook.plans.ledger import record_arrivals
from stallbook.plans.load import load
from stallbook.plans.steps import RETRY_DELAY, retry_once
from stallbook.plans.warehouse import Warehouse
from stallbook.sources.sales import batch_no_column
from stallbook.sources.staging_csv import WRITE_OPTIONS, to_staging_rows
from stallbook.storage.files import Location
from stallbook.storage.scratch import create_scratch_folder
from stallbook.storage.table import Table
from stallbook.streaming.sinks import (
    TRIGGER_EVERY_MINUTE,
    TRIGGER_AVAILABLE_NOW,
    Trigger,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

Catalogs = tuple[DataFrame, DataFrame]


def start_staging(
    transactions: DataFrame,
    staging: str,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_MINUTE,
) -> StreamingQuery:
    """Stage every row as CSV exactly once, using Spark's transactional file sink.

    The checkpoint replaces the id high-water mark, so low and late-arriving ids are staged too.
    """
    writer = (
        to_staging_rows(transactions).writeStream.format("csv").options(**WRITE_OPTIONS)
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(staging)
    )


def start_star_load(
    transactions: DataFrame,
    warehouse: Warehouse,
    catalogs: Callable[[], Catalogs],
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_MINUTE,
    *,
    unique_ids: bool = False,
    retry_delay: timedelta = RETRY_DELAY,
) -> StreamingQuery:
    """Load each micro-batch into the star schema, skipping existing rows so replays are idempotent.

    `catalogs` returns the current vendors and products. A load that fails, for example on a
    commit conflict with another job, is retried once. Small files are compacted between
    micro-batches.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        retry_once(
            lambda: load(warehouse, batch_df, *catalogs(), unique_ids=unique_ids),
            retry_delay,
        )
        retry_once(lambda: compact_when_due(warehouse.tables().values()), retry_delay)

    return start_foreach_batch(transactions, load_batch, checkpoint, trigger)


def start_ledger(
    feed: DataFrame,
    ledger: Table,
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_MINUTE,
) -> StreamingQuery:
    """Record each sale's first arrival, deduplicating against the ids already in the ledger."""

    def record_batch(batch_df: DataFrame, _batch_id: int) -> None:
        record_arrivals(ledger, batch_df)
        compact_when_due([ledger])

    return start_foreach_batch(feed, record_batch, checkpoint, trigger)


def start_cycles(
    transactions: DataFrame,
    cycle: EltCycle,
    catalogs: Callable[[int | None], Catalogs],
    checkpoint: str,
    trigger: Trigger = TRIGGER_EVERY_MINUTE,
) -> StreamingQuery:
    """Start the ELT service, which runs one extract-and-load cycle per trigger with new rows.

    A failed step is retried once after the cycle's retry delay. If it fails again the query stops,
    and a restart resumes with the same micro-batch, which is logged only once. `catalogs` takes
    the micro-batch's highest `batch_no`, if any, and returns the vendors and products. Small
    files are compacted between cycles.
    """

    def run_cycle(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 with a new checkpoint, so qualify them with the query id.
        query_id = json.loads(
            Location(batch_df.sparkSession, f"{checkpoint}/metadata").read_text()
        )["id"]
        (latest_batch_no,) = batch_df.agg(F.max(batch_no_column(batch_df))).first()
        cycle.run(
            batch_df,
            *catalogs(latest_batch_no),
            latest_batch_no,
            delivery=f"{query_id}/{batch_id}",
        )
        retry_once(
            lambda: compact_when_due(cycle.warehouse.tables().values()),
            cycle.retry_delay,
        )

    return start_foreach_batch(transactions, run_cycle, checkpoint, trigger)


def start_polling(
    spark: SparkSession,
    job: Callable[[], object],
    trigger: Trigger = TRIGGER_EVERY_MINUTE,
) -> StreamingQuery:
    """Run an idempotent `job` on every trigger to poll a non-streaming source such as a database.

    Runs never overlap, and triggers missed during a run are skipped. A failure is logged and the
    work is left to the next trigger, except with `TRIGGER_AVAILABLE_NOW`, where it is raised.
    """

    def run_job(_batch_df: DataFrame, _batch_id: int) -> None:
        try:
            job()
        except Exception:
            if trigger == TRIGGER_AVAILABLE_NOW:
                raise
            log.exception("run failed; the next tick takes over")

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_foreach_batch(
        rate_stream, run_job, create_scratch_folder(spark, "ticks"), trigger
    )
