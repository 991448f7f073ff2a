"""SCD Type 2 history of catalog entries. The star schema dimensions keep only the first version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from stallbook.schemas import INT, LONG, MONEY, TEXT, schema_of
from stallbook.storage.table import Table

VERSION_SCHEMA = schema_of(entry_id=LONG, catalog=TEXT, name=TEXT, price=MONEY)
HISTORY_SCHEMA = schema_of(VERSION_SCHEMA, from_batch=INT, to_batch=INT, status=TEXT)


def open_history(spark: SparkSession, location: str) -> Table:
    """Open a catalog's history table at `location`, creating it if it does not exist."""
    return Table(spark, location, HISTORY_SCHEMA, "status").create()


def merge_snapshot(history: Table, entries: DataFrame, batch_no: int) -> None:
    """Merge the full catalog snapshot for `batch_no`, skipping batches that are already merged.

    Versions missing from the snapshot are closed by setting `to_batch`, and new versions are
    opened with `from_batch`. Closed versions are never read or written again.
    """
    history_snapshot = history.snapshot()
    if (
        "batch_no" in history_snapshot.notes
        and batch_no <= history_snapshot.notes["batch_no"]
    ):
        return

    incoming = entries.select(*VERSION_SCHEMA.names, lit(True).alias("listed"))
    versions = (
        history_snapshot.read(["open"])
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*VERSION_SCHEMA.names)
        .agg(
            coalesce(F.min("from_batch"), lit(batch_no)).alias("from_batch"),
            when(count("listed") == 0, batch_no).alias("to_batch"),
        )
        .withColumn(
            "status", when(col("to_batch").isNull(), "open").otherwise("closed")
        )
    )
    history_snapshot.commit(
        versions,
        replacing=history_snapshot.folders_of(["open"]),
        notes={"batch_no": batch_no},
        arranged=True,
    )
