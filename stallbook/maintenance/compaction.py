"""Compact the small files that frequent loads leave in a table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    regexp_extract,
    substring_index,
)

from stallbook.schemas import LONG, TEXT, empty_dataframe, schema_of
from stallbook.storage.scratch import checkpoint
from stallbook.storage.table import Snapshot, Table

TARGET_FILE_BYTES = 256 * 1024 * 1024
COMMITS_BETWEEN_COMPACTIONS = 32

FOLDER_SIZE_SCHEMA = schema_of(partition=TEXT, folder=TEXT, files=LONG, bytes=LONG)


def folder_sizes(snapshot: Snapshot) -> DataFrame:
    """Return the data file count and total bytes of each table folder without opening any files."""
    spark = snapshot.table.spark
    data_path = snapshot.table.data
    if not snapshot.folders:
        return empty_dataframe(spark, FOLDER_SIZE_SCHEMA)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    folder_col = regexp_extract("path", r"([^/]+/[^/]+)/[^/]+$", 1)
    return (
        reader.load([f"{data_path}/{folder}" for folder in snapshot.folders])
        .groupBy(
            substring_index(folder_col, "=", -1).alias("partition"),
            folder_col.alias("folder"),
        )
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each partition's small files into files of about `target_bytes`.

    Returns each `partition` with its `files_before`. Folders of well-sized files are skipped, so
    one late-arriving sale does not trigger a rewrite of its whole daily partition. Readers see the
    old files until the new ones are committed, and loads can append concurrently.
    """
    snapshot = table.snapshot()
    sizes = checkpoint(folder_sizes(snapshot))
    # Collects only one row per partition, which for sales means one per calendar day.
    plan = (
        sizes.where(col("bytes") / col("files") < target_bytes / 2)
        .groupBy("partition")
        .agg(
            collect_list("folder").alias("folders"),
            F.sum("files").alias("files"),
            ceil(F.sum("bytes") / target_bytes).alias("files_needed"),
        )
        .where("files_needed < files")
        .collect()
    )
    if plan:
        small_file_folders = [
            folder for partition in plan for folder in partition.folders
        ]
        compacted_folders = snapshot.write(
            _repartition_into_files(snapshot, plan), arranged=True
        )
        table.snapshot().publish(compacted_folders, replacing=small_file_folders)
    return sizes.groupBy("partition").agg(F.sum("files").alias("files_before"))


def _repartition_into_files(snapshot: Snapshot, plan: list[Row]) -> DataFrame:
    """Repartition the rows of each table partition to match its target file count.

    Multi-file partitions are range-partitioned on the table's first column to allow file skipping.
    """
    table = snapshot.table
    range_key = snapshot.table.schema.names[0]
    repartitioned_dfs = [
        snapshot.read_folders(partition.folders).repartitionByRange(
            partition.files_needed, range_key
        )
        for partition in plan
        if partition.files_needed > 1
    ]
    if single_file_partitions := [
        partition for partition in plan if partition.files_needed == 1
    ]:
        df = snapshot.read_folders(
            [
                folder
                for partition in single_file_partitions
                for folder in partition.folders
            ]
        )
        repartitioned_dfs.append(
            df.repartition(len(single_file_partitions), table.partition_value())
        )
    return reduce(DataFrame.union, repartitioned_dfs)


def compact_when_due(tables: Iterable[Table]) -> None:
    """Compact tables with at least `COMMITS_BETWEEN_COMPACTIONS` commits since their last compaction.

    A service calls this between loads so that the number of folders in a manifest is bounded by
    data size rather than by service uptime.
    """
    for table in tables:
        snapshot = table.snapshot()
        if (
            snapshot.version - snapshot.notes.get("compacted_at", 1)
            >= COMMITS_BETWEEN_COMPACTIONS
        ):
            compact(table)
            compacted = table.snapshot()
            compacted.publish([], notes={"compacted_at": compacted.version + 1})
