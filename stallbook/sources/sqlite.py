"""Read the operational tables from an SQLite file, for which Spark ships no connector."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stallbook.schemas import TEXT, schema_of
from stallbook.sources.database import Database, IdRange

FETCH_SIZE = 10_000
LOCK_TIMEOUT_SECONDS = 60


class SqliteDatabase(Database):
    """An SQLite file, opened read-only. It must be available at the same path on every executor."""

    def __init__(self, spark: SparkSession, path: str, connections: int = 8):
        super().__init__(spark, connections)
        self._uri = f"{Path(path).resolve(strict=True).as_uri()}?mode=ro"

    def _pieces(
        self, table: str, key: str, id_range: IdRange, max_rows: int
    ) -> Iterator[IdRange]:
        """Split a key range in a single pass using keyset pagination.

        A recursive histogram would make SQLite sort the keys at every level.
        """
        low, remaining = id_range.low, id_range.rows
        while remaining > max_rows:
            boundary_rows = self._ask(
                f"SELECT {key} FROM {table} WHERE {key} > {low} AND {key} <= {id_range.high}"
                f" ORDER BY {key} LIMIT 1 OFFSET {max_rows - 1}"
            )
            if not boundary_rows:
                break
            next_low = int(boundary_rows[0][0])
            yield IdRange(low, next_low - 1, max_rows)
            low, remaining = next_low, remaining - max_rows
        yield IdRange(low, id_range.high, remaining)

    def _ask(self, query: str) -> Sequence[Sequence]:
        with closing(
            sqlite3.connect(self._uri, uri=True, timeout=LOCK_TIMEOUT_SECONDS)
        ) as conn:
            return conn.execute(query).fetchall()

    def _scan(self, table: str, predicates: Sequence[str]) -> DataFrame:
        names = [
            name
            for (name,) in self._ask(f"SELECT name FROM pragma_table_info('{table}')")
        ]
        # SQLite is dynamically typed, so read every column as text and cast it in Spark.
        select_list = ", ".join(f'CAST("{name}" AS TEXT)' for name in names)
        queries = [
            f"SELECT {select_list} FROM {table} WHERE {pred}" for pred in predicates
        ]
        uri = self._uri

        # This is a closure so that executors can run it without having this package installed.
        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids = [
                query_id for batch in batches for query_id in batch["id"].to_pylist()
            ]
            with closing(
                sqlite3.connect(uri, uri=True, timeout=LOCK_TIMEOUT_SECONDS)
            ) as conn:
                for query_id in query_ids:
                    cursor = conn.execute(queries[query_id])
                    while rows := cursor.fetchmany(FETCH_SIZE):
                        columns = [
                            pa.array(column, pa.string()) for column in zip(*rows)
                        ]
                        yield pa.record_batch(columns, names)

        query_ids_df = self.spark.range(len(queries), numPartitions=len(queries))
        return query_ids_df.mapInArrow(
            read_partition, schema_of(**dict.fromkeys(names, TEXT))
        )
