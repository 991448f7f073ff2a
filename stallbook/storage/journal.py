"""An append-only log of small JSON entries, with one file per entry."""

from __future__ import annotations

import json
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallbook.schemas import empty_dataframe
from stallbook.storage.files import Location


class ConcurrentWriteError(RuntimeError):
    """Another job committed first; the caller must retry from the latest state."""


class Journal:
    """A folder of entries numbered sequentially from 1. Entries are never modified or deleted."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = Location(spark, location)
        self._seen = 0

    @staticmethod
    def _name(entry_no: int) -> str:
        return f"{entry_no:012d}.json"

    def _lacks(self, entry_no: int) -> bool:
        return not (self.folder / self._name(entry_no)).exists()

    def is_empty(self) -> bool:
        return not self._seen and self._lacks(1)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty.

        Uses exponential search from the last seen entry, because listing a large folder is slow.
        """
        latest, step = self._seen, 1
        while not self._lacks(latest + step):
            latest, step = latest + step, 2 * step
        latest += bisect_right(range(latest + 1, latest + step), False, key=self._lacks)
        self._seen = latest
        return latest

    def entry(self, entry_no: int) -> dict:
        """Read an entry, returning an empty dict for entry 0 or a blank file."""
        text = (self.folder / self._name(entry_no)).read_text() if entry_no else ""
        return json.loads(text) if text.strip() else {}

    def add(self, entry_no: int, entry: dict) -> None:
        """Append an entry. `entry_no` must directly follow the last entry the caller read."""
        try:
            self.folder.publish(
                self._name(entry_no), json.dumps(entry, default=str) + "\n"
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.folder} already has entry {entry_no}"
            ) from exc

    def read(self, schema: StructType) -> DataFrame:
        """Read all entries as a DataFrame."""
        spark = self.folder.spark
        if self.is_empty():
            return empty_dataframe(spark, schema)
        return spark.read.schema(schema).json(self.folder.path)
