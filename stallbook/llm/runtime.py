"""Spark session setup and materialization helpers for the text operators."""

from __future__ import annotations

import io
import zipfile
from contextlib import closing
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

import stallbook
from stallbook.session import changed_settings
from stallbook.storage.files import Location
from stallbook.storage.scratch import (
    checkpoint_with_stats,
    create_scratch_folder,
    write_scratch_table,
)

BROADCAST_ROWS = 250_000

DEFAULTS = {
    # Text lengths vary too much for a row limit to bound the batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def prepare(spark: SparkSession) -> None:
    """Apply any `DEFAULTS` not already set on the session, and ship this package to executors."""
    for name, value in DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    _ship_package(spark)


@cache
def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(stallbook.__file__).parent
    if not package_dir.is_dir():
        return  # Already distributed as an archive via `--py-files`.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = create_scratch_folder(spark, "code")
    target = Location(spark, folder) / f"{folder.rpartition('/')[2]}.zip"
    with closing(target.file_system.create(target.hadoop_path, False)) as stream:
        stream.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


def materialize_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a table in the shared scratch folder.

    Its shuffle files are not needed afterwards, so Spark is configured to delete them immediately.
    This bounds a multi-step job's disk usage by its largest step rather than the sum of all steps.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with changed_settings(df.sparkSession, cleanup_conf):
        return write_scratch_table(df, label)


def broadcast_if_few_rows(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join for up to `BROADCAST_ROWS` rows, and a sort-merge join otherwise.

    `df` should already be materialized and have only a few numeric columns.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return broadcast(df) if n_rows <= BROADCAST_ROWS else df.hint("merge")


def materialize_narrow_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a join hint with `broadcast_if_few_rows`."""
    checkpointed, stats = checkpoint_with_stats(df)
    return broadcast_if_few_rows(checkpointed, stats.size)
