"""Replay stored rows through a streaming job, to backfill it or to test restart recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stallbook.schemas import INT
from stallbook.storage.files import Location
from stallbook.storage.scratch import create_scratch_folder
from stallbook.streaming.sinks import (
    TRIGGER_ON_ARRIVAL,
    TRIGGER_AVAILABLE_NOW,
    Trigger,
    read_parquet_stream,
)

StartJob = Callable[[DataFrame, Trigger], StreamingQuery]


def increment_by_id_range(transactions: DataFrame, num_batches: int = 3) -> Column:
    """Return a column that assigns rows to roughly equal batches by ascending transaction id."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = transactions.approxQuantile("transaction_id", probabilities, 0.01)
    return sum(
        ((col("transaction_id") > boundary).cast(INT) for boundary in boundaries),
        lit(0),
    )


def run_with_outage(
    stream: DataFrame, producers: Sequence[Callable[[], None]], start_job: StartJob
) -> None:
    """Run a job over `stream` while `producers` feed it, simulating an outage halfway through.

    The first half of the producers run one at a time while the job is active. The rest run while
    it is stopped, and the restarted job processes that backlog.
    """
    midpoint = (len(producers) + 1) // 2
    query = start_job(stream, TRIGGER_ON_ARRIVAL)
    try:
        for produce_batch in producers[:midpoint]:
            produce_batch()
            # Wait twice: the first call may return after a poll that began before the files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    for produce_batch in producers[midpoint:]:
        produce_batch()
    start_job(stream, TRIGGER_AVAILABLE_NOW).awaitTermination()


def replay(df: DataFrame, batch_col: Column, start_job: StartJob) -> None:
    """Replay `df` unchanged via `run_with_outage`, in ascending order of the integer `batch_col`."""
    spark = df.sparkSession
    root = Location(spark, create_scratch_folder(spark, "replay"))
    pending_dir = root / "waiting"
    landing_dir = (root / "landing").make_folder()
    df.withColumn("increment", batch_col).write.partitionBy("increment").parquet(
        pending_dir.path
    )
    partition_names = sorted(
        pending_dir.names("increment="), key=lambda name: int(name.partition("=")[2])
    )
    producers = [
        partial((pending_dir / name).move_to, landing_dir / name)
        for name in partition_names
    ]
    run_with_outage(
        read_parquet_stream(spark, landing_dir.path, df.schema), producers, start_job
    )
