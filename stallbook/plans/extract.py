"""Incremental extract of transactions above a high-water mark to staging CSV files."""

from __future__ import annotations

import logging
import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stallbook.schemas import INT, LONG, schema_of
from stallbook.sources.sales import as_transactions, first_deliveries
from stallbook.sources.staging_csv import read_staged, write_staged
from stallbook.storage.files import Location
from stallbook.storage.journal import Journal
from stallbook.storage.measuring import save_with_stats

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = schema_of(
    run_no=INT, batch_no=INT, from_id=LONG, to_id=LONG, row_count=LONG
)


class ExtractRun(NamedTuple):
    """A run log entry: `row_count` rows advanced the high-water mark from `from_id` to `to_id`."""

    run_no: int
    batch_no: int | None
    from_id: int
    to_id: int
    row_count: int

    def plus(self, num_rows: int, highest_id: int | None) -> ExtractRun:
        """Return a copy with `num_rows` more staged rows and `to_id` covering `highest_id`."""
        to_id = max(self.to_id, highest_id or 0)
        return self._replace(to_id=to_id, row_count=self.row_count + num_rows)


class IncrementalExtractor:
    """Stages transactions under `staging` and stores its run log and high-water mark under `state`.

    Rows are not validated, and ids arriving at or below the high-water mark are never staged.
    Staged files are immutable, so consumers can read them incrementally. Run one extract at a time.
    """

    def __init__(self, spark: SparkSession, staging: str, state: str):
        self.spark = spark
        self.staging = staging
        self._runs = Journal(spark, state)

    def mark(self) -> int:
        """Return the high-water mark (largest staged id), or 0 if the state is missing or empty."""
        return self._runs.entry(self._runs.last_number()).get("to_id", 0)

    def skip_to(self, high_water_mark: int) -> None:
        """Advance the high-water mark without staging rows, to take over from another extractor."""
        run = ExtractRun(
            self._runs.last_number() + 1, None, self.mark(), high_water_mark, 0
        )
        if run.to_id > run.from_id:
            self._runs.add(run.run_no, run._asdict())

    def run(
        self,
        transactions: DataFrame,
        batch_no: int | None = None,
        *,
        unique_ids: bool = False,
    ) -> ExtractRun:
        """Stage the rows above the high-water mark, then commit the new mark.

        Rows are deduplicated by id, keeping the first to arrive. Set `unique_ids` if the ids are
        already unique to avoid a shuffle.
        """
        run = self.stage(transactions, batch_no, unique_ids=unique_ids)
        self._runs.add(run.run_no, run._asdict())
        log.info(
            "staged %d rows; mark moved from %d to %d",
            run.row_count,
            run.from_id,
            run.to_id,
        )
        return run

    def stage(
        self,
        transactions: DataFrame,
        batch_no: int | None = None,
        *,
        unique_ids: bool = False,
    ) -> ExtractRun:
        """Write rows to staging without advancing the high-water mark (the first step of `run`).

        If an earlier run stopped after this step, its files count as part of this run and only
        the missing rows are written.
        """
        high_water_mark = self.mark()
        run = ExtractRun(
            self._runs.last_number() + 1, batch_no, high_water_mark, high_water_mark, 0
        )
        incremental_df = as_transactions(transactions).where(
            col("transaction_id") > high_water_mark
        )
        pending_df = incremental_df if unique_ids else first_deliveries(incremental_df)

        run_path = f"{self.staging}/from_id={high_water_mark}"
        # Without a high-water mark the state may have been lost, so any staged file may be uncommitted.
        recovery_path = run_path if high_water_mark else self.staging
        if Location(self.spark, recovery_path).exists():
            recovered_df = read_staged(self.spark, recovery_path)
            run = run.plus(
                *recovered_df.agg(count("*"), F.max("transaction_id")).first()
            )
            pending_df = pending_df.join(recovered_df, "transaction_id", "left_anti")
        if incremental_df.isEmpty():
            return run

        write = partial(write_staged, folder=f"{run_path}/attempt=a{uuid.uuid4().hex}")
        _, write_stats = save_with_stats(
            pending_df, write, highest_id=F.max("transaction_id")
        )
        return run.plus(write_stats.size, write_stats.highest_id)

    def staged(self) -> DataFrame:
        """Read all staged rows, with their run's starting high-water mark as `from_id`."""
        return read_staged(self.spark, self.staging, from_id=LONG)

    def run_log(self) -> DataFrame:
        """Return one row per completed run."""
        return self._runs.read(RUN_LOG_SCHEMA)
