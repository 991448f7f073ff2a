"""Streaming ingestion of staging CSV files that may contain malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallbook.maintenance.compaction import compact_when_due
from stallbook.plans.merge import insert_new_transactions
from stallbook.plans.steps import run_concurrently
from stallbook.schemas import SALE, TEXT, schema_of
from stallbook.sources.staging_lines import bad_lines, classify_lines, records
from stallbook.storage.scratch import checkpoint
from stallbook.storage.table import Table
from stallbook.streaming.sinks import (
    TRIGGER_EVERY_MINUTE,
    Trigger,
    file_stream_reader,
    start_foreach_batch,
)

BAD_LINES_SCHEMA = schema_of(file_name=TEXT, raw_line=TEXT)


def read_staging_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under `folder` as a stream with `file_name` and `raw_line` columns."""
    lines = file_stream_reader(spark).text(folder, lineSep="\n")
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS raw_line")


class StagingIngest:
    """Stores deduplicated records and quarantines malformed lines, under one location.

    Records with the same id but different values are both kept: the order in which files were
    written is unknown, so there is no way to tell which one is the correction.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.progress = f"{location}/checkpoint"
        self.records = Table(spark, f"{location}/records", SALE)
        self.bad_lines = Table(spark, f"{location}/bad_lines", BAD_LINES_SCHEMA)

    def start(
        self, lines: DataFrame, trigger: Trigger = TRIGGER_EVERY_MINUTE
    ) -> StreamingQuery:
        """Start or resume ingesting the stream of `lines`."""
        self.records.create()
        self.bad_lines.create()
        return start_foreach_batch(
            classify_lines(lines), self.ingest, self.progress, trigger
        )

    def ingest(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of classified lines idempotently."""
        lines = checkpoint(batch_df)
        distinct_records = records(lines).select(*SALE.names).distinct()
        run_concurrently(
            lines.sparkSession,
            lambda: insert_new_transactions(self.records, distinct_records, SALE.names),
            lambda: self._quarantine(lines, batch_id),
        )
        compact_when_due([self.records, self.bad_lines])

    def _quarantine(self, lines: DataFrame, batch_id: int) -> None:
        snapshot = self.bad_lines.snapshot()
        if batch_id > snapshot.notes.get("increment", -1):
            snapshot.commit(bad_lines(lines), notes={"increment": batch_id})
