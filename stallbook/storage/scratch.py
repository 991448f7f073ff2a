"""Store intermediate results in the cluster's shared checkpoint directory.

No data is stored solely on an executor, so results survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from stallbook.session import is_local
from stallbook.storage.files import Location, store
from stallbook.storage.measuring import Stats, save_with_stats


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured_dir or _create_temp_folder(spark))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _delete_on_exit(
        Location(spark, f"file://{tempfile.mkdtemp(prefix='stallbook-')}")
    )


def _delete_on_exit(temp_folder: Location) -> str:
    temp_folder.file_system.deleteOnExit(temp_folder.hadoop_path)
    return temp_folder.path


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named scratch folder that is deleted when the application exits."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    return _delete_on_exit(
        (Location(spark, get_scratch_root(spark)) / name).make_folder()
    )


def write_scratch_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` as Parquet to a new scratch folder and read them back."""
    return store(rows, f"{create_scratch_folder(rows.sparkSession, prefix)}/rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and truncate their lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_stats(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Stats]:
    """Checkpoint `rows`, computing the row count (`size`) and `aggregates` in the same pass."""
    return save_with_stats(rows, checkpoint, **aggregates)
