"""File and folder utilities for shared storage."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cache, cached_property

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to the new folder `path` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _path_class(context: SparkContext):
    return getattr(context._jvm, "org.apache.hadoop.fs.Path")


class Location:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        child.file_system = self.file_system
        return child

    @cached_property
    def hadoop_path(self):
        return _path_class(self.spark.sparkContext)(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted child names starting with `prefix`, or [] if the folder is missing."""
        statuses = (
            self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self) -> Location:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small text file in this folder."""
        temp_file = self / f".{uuid.uuid4().hex}.draft"
        with closing(self.file_system.create(temp_file.hadoop_path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self / name)
