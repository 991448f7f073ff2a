"""Parquet tables with atomic commits.

A Spark append or overwrite that fails while moving its files leaves a partial write. To avoid
this, each change is written to a new folder and then committed with a manifest that lists the
table's partition folders:

    data/write=w1f.../sale_date=2024-03-01/part-....parquet
    manifests/000000000002.json

A job that fails before writing its manifest leaves the table unchanged. The manifest also holds
job metadata (`notes`), such as the number of keys assigned, so progress and data stay consistent.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stallbook.schemas import empty_dataframe
from stallbook.storage.files import Location
from stallbook.storage.journal import ConcurrentWriteError, Journal

SMALL_WRITE_ROWS = 1_000_000
SMALL_WRITE_TASKS = 8

# Parquet v2 delta-encodes integers, so ascending keys take a few bits each.
PACKED_WRITE_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}


class MissingTableError(FileNotFoundError):
    """A table was read before any job had created it."""


def partition_of(folder: str) -> str:
    """Extract the partition value, such as 2024-03-01, from a folder name."""
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class Table:
    """A table's location, schema and partitioning. Files are sorted by the first column.

    `packed` enables Parquet v2 and zstd, which suit large tables of mostly ascending keys.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: str | None = None
    packed: bool = False

    @cached_property
    def data(self) -> Location:
        return Location(self.spark, f"{self.location}/data")

    @cached_property
    def manifests(self) -> Journal:
        return Journal(self.spark, f"{self.location}/manifests")

    @property
    def partition_column(self) -> str:
        return self.partition_by or "part"

    def partition_value(self) -> Column:
        """Return the partition expression. Without `partition_by`, there is a single partition."""
        return col(self.partition_by) if self.partition_by else lit("all")

    def exists(self) -> bool:
        return not self.manifests.is_empty()

    def create(self) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.manifests.add(1, {"folders": [], "notes": {}})
        return self

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest."""
        manifests = self.manifests
        version = version or manifests.last_number()
        if not version:
            raise MissingTableError(
                f"there is no table at {self.location}; run its load first"
            )
        manifest = manifests.entry(version)
        return Snapshot(
            self, version, frozenset(manifest["folders"]), manifest["notes"]
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.snapshot().read()

    def folders_in(self, write_dir: str) -> list[str]:
        """List the partition folders created by one write."""
        names = (self.data / write_dir).names(f"{self.partition_column}=")
        return [f"{write_dir}/{name}" for name in names]

    def unused_paths(self) -> list[str]:
        """List the folders that were replaced or never committed.

        They can be deleted once no running job can still be reading or writing them.
        """
        folders = {
            folder
            for name in self.data.names("write=")
            for folder in self.folders_in(name)
        }
        return [
            f"{self.data}/{folder}"
            for folder in sorted(folders - self.snapshot().folders)
        ]


@dataclass(frozen=True)
class Snapshot:
    """A table version defined by one manifest. Committing from a stale snapshot fails."""

    table: Table
    version: int
    folders: frozenset[str]
    notes: Mapping[str, Any]

    @property
    def partitions(self) -> list[str]:
        return sorted(set(map(partition_of, self.folders)))

    def folders_of(self, partitions: Iterable[str]) -> set[str]:
        partition_values = set(partitions)
        return {
            folder
            for folder in self.folders
            if partition_of(folder) in partition_values
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given `partitions` (all by default), pruning the rest before file listing."""
        folders = self.folders if partitions is None else self.folders_of(partitions)
        return self.read_folders(folders)

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        spark = self.table.spark
        schema = self.table.schema
        data_dir = self.table.data
        if not folders:
            return empty_dataframe(spark, schema)
        reader = spark.read.schema(schema).option("basePath", data_dir.path)
        paths = (f"{data_dir}/{folder}" for folder in sorted(folders))
        return reader.parquet(*paths).select(*schema.names)

    def commit(
        self,
        rows: DataFrame,
        *,
        replacing: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
        at_most: int | None = None,
        arranged: bool = False,
    ) -> None:
        """Write `rows` and publish them atomically. See `write` and `publish`."""
        self.publish(
            self.write(rows, at_most=at_most, arranged=arranged), replacing, notes
        )

    def write(
        self, rows: DataFrame, *, at_most: int | None = None, arranged: bool = False
    ) -> list[str]:
        """Write `rows` to new, uncommitted partition folders and return those folders.

        Rows are repartitioned to avoid small files; set `arranged` if that was already done.
        `at_most` is an optional upper bound on the row count.
        """
        table = self.table
        write_dir = f"write=w{uuid.uuid4().hex}"
        rows = rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in table.schema
            )
        )
        (
            (rows if arranged else self.arrange(rows, at_most))
            .withColumn(table.partition_column, table.partition_value())
            .sortWithinPartitions(table.partition_column, table.schema.names[0])
            .write.partitionBy(table.partition_column)
            .options(**(PACKED_WRITE_OPTIONS if table.packed else {}))
            .parquet(f"{table.data}/{write_dir}")
        )
        return table.folders_in(write_dir)

    def publish(
        self,
        new_folders: Collection[str],
        replacing: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit a manifest adding `new_folders` and `notes`, minus `replacing`."""
        if not self.folders.issuperset(replacing):
            raise ConcurrentWriteError(
                f"another job has rewritten parts of {self.table.location}"
            )
        folders = self.folders.difference(replacing).union(new_folders)
        notes = {**self.notes, **(notes or {})}
        if folders != self.folders or notes != self.notes:
            self.table.manifests.add(
                self.version + 1, {"folders": sorted(folders), "notes": notes}
            )

    def arrange(self, rows: DataFrame, at_most: int | None = None) -> DataFrame:
        """Repartition `rows` to avoid small files. `at_most` is an upper bound on the row count."""
        partition_column = self.table.partition_by
        if partition_column is None:
            # Large writes produce well-sized files without a shuffle.
            return (
                rows
                if at_most and at_most > SMALL_WRITE_ROWS
                else rows.hint("rebalance")
            )
        if at_most is not None and at_most <= SMALL_WRITE_ROWS:
            # Opening files dominates a small write, and rebalancing would run it all in one task.
            return rows.repartition(SMALL_WRITE_TASKS, partition_column)
        return rows.hint("rebalance", partition_column)
