"""Text corpus tables and the conventions shared by all corpus operators.

Every operator treats null text as an empty string. Operators that add columns overwrite input
columns with the same names and preserve all others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)


@dataclass(frozen=True)
class Corpus:
    """Lazy reader for the corpus tables in `folder`. Only the tables a job reads need to exist."""

    spark: SparkSession
    folder: str

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._table("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) `quality` and `toxic` labels for a subset of `doc_id` values."""
        return self._table("labels")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors, with columns `vec_id` and `embedding` (an array of floats)."""
        return self._table("embeddings")

    @property
    def conversations(self) -> DataFrame:
        """One row per message: `conv_id`, `turn`, `role` and `text`."""
        return self._table("conversations")


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_key() -> Column:
    """Build a (`doc_id`, text hash) key that distinguishes texts with null or duplicate ids."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("text_hash"))


def is_held_out(folds: int) -> Column:
    """Return true if `doc_id` is null or the CRC-32 of its string form is divisible by `folds`."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % folds == 0, lit(True))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` reads it per array element."""
    return transform(array(value), func)[0]
