"""Shared streaming utilities: file sources, triggers and exactly-once table updates."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from stallbook.storage.scratch import checkpoint_with_stats
from stallbook.storage.table import Table

Trigger = Mapping[str, object]

# Spark skips missed triggers: the next micro-batch processes the whole backlog.
TRIGGER_EVERY_MINUTE: Trigger = {"processingTime": "1 minute"}
TRIGGER_ON_ARRIVAL: Trigger = {"processingTime": "0 seconds"}
TRIGGER_AVAILABLE_NOW: Trigger = {"availableNow": True}

# Tiered compaction: every 8th micro-batch is merged with the previous 7, and likewise for the
# longer spans. This keeps the file count low while rewriting each row at most three times.
MERGE_SPANS = (8, 64, 512)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their age.

    Backlog files keep their modification times when moved in, and by default Spark silently skips
    files a week older than the newest. Each file is read once, so it must arrive fully written.
    """
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="365000d")


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files under `folder` recursively as a stream."""
    return file_stream_reader(spark).schema(schema).parquet(folder)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its batch id."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def update_partial_aggregates(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Write a micro-batch to a table of partial aggregates.

    `batch_df` has the table's columns, and `aggregate` must preserve them. A micro-batch is
    normally just appended, so that one late sale does not force a rewrite of its date partition;
    readers must therefore re-aggregate. The batch id is committed with the rows so that replayed
    batches can be detected and skipped.
    """
    snapshot = table.snapshot()
    if batch_id <= snapshot.notes.get("increment", -1):
        return
    merge_span = max(span for span in (1, *MERGE_SPANS) if snapshot.version % span == 0)
    recent_folders = (
        snapshot.folders - table.snapshot(snapshot.version - merge_span + 1).folders
    )
    merged_df, stats = checkpoint_with_stats(
        aggregate(batch_df.unionByName(snapshot.read_folders(recent_folders)))
    )
    commit_metadata = {"increment": batch_id}
    snapshot.commit(
        merged_df, replacing=recent_folders, notes=commit_metadata, at_most=stats.size
    )
