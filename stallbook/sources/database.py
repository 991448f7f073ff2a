"""Read the operational tables from a live relational database.

The database holds `vendors`, `products` and an insert-only `transactions` table whose time
column is called `timestamp`. Only SELECT statements are sent to it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallbook.schemas import (
    PRODUCTS,
    TRANSACTIONS,
    VENDORS,
    conform_to_schema,
    empty_dataframe,
)
from stallbook.sources.sales import as_transactions
from stallbook.storage.scratch import checkpoint

HISTOGRAM_BUCKETS = 1024


class IdRange(NamedTuple):
    """An inclusive primary key range and its row count."""

    low: int
    high: int
    rows: int


class SourceTables(NamedTuple):
    """A point-in-time view of the operational tables."""

    transactions: DataFrame
    vendors: DataFrame
    products: DataFrame


class Database(ABC):
    """An operational database, read by Spark tasks over at most `connections` connections."""

    def __init__(self, spark: SparkSession, connections: int = 8):
        self.spark = spark
        self.connections = connections

    @abstractmethod
    def _ask(self, query: str) -> Sequence[Sequence]:
        """Run a query and collect its rows on the driver. The result set must be small."""

    @abstractmethod
    def _scan(self, table: str, predicates: Sequence[str]) -> DataFrame:
        """Read a table with one partition per predicate."""

    def snapshot(self, mark: int | None = None) -> SourceTables:
        """Return the result of `tables`, with the transactions checkpointed as well."""
        tables = self.tables(mark)
        return tables._replace(transactions=checkpoint(tables.transactions))

    def tables(self, mark: int | None = None) -> SourceTables:
        """Return a lazy scan of the transactions and checkpoints of both catalogs.

        Only ids above the high-water mark `mark` are read, or all transactions if it is None.

        The connections do not share a database transaction, so consistency depends on read order.
        The maximum id is captured first, giving every connection the same upper bound. The
        catalogs are read afterwards, so they contain every row those transactions reference. This
        assumes that ids are committed in order and that no catalog row changes during the read.
        """
        return SourceTables(
            transactions=self._read("transactions", TRANSACTIONS, mark),
            vendors=checkpoint(self._read("vendors", VENDORS)),
            products=checkpoint(self._read("products", PRODUCTS)),
        )

    def id_ranges(
        self, table: str, key_column: str, above: int | None = None
    ) -> list[IdRange]:
        """Split a table into one key range per connection, with roughly equal row counts.

        Spark's built-in JDBC partitioning uses a fixed stride, so a single large gap in the ids
        would skew nearly all rows onto one connection.
        """
        where_clause = "" if above is None else f" WHERE {key_column} > {int(above)}"
        [(low, high, row_count)] = self._ask(
            f"SELECT MIN({key_column}) AS low_id, MAX({key_column}) AS high_id, COUNT(*) AS id_count"
            f" FROM {table}{where_clause}"
        )
        if not row_count:
            return []
        full_range = IdRange(int(low), int(high), int(row_count))
        max_bucket_rows = max(1, full_range.rows // (4 * self.connections))
        partitions: dict[int, IdRange] = {}
        row_offset = 0
        for bucket in self._pieces(table, key_column, full_range, max_bucket_rows):
            index = min(
                row_offset * self.connections // full_range.rows, self.connections - 1
            )
            current = partitions.get(index, IdRange(bucket.low, bucket.high, 0))
            partitions[index] = IdRange(
                current.low, bucket.high, current.rows + bucket.rows
            )
            row_offset += bucket.rows
        return list(partitions.values())

    def _pieces(
        self, table: str, key: str, id_range: IdRange, max_rows: int
    ) -> Iterator[IdRange]:
        """Recursively split a key range into histogram buckets of at most `max_rows` rows."""
        if id_range.rows <= max_rows or id_range.low == id_range.high:
            yield id_range
            return
        bucket_width = (id_range.high - id_range.low) // HISTOGRAM_BUCKETS + 1
        bucket_expr = (
            f"FLOOR({key} / {bucket_width} - ({id_range.low // bucket_width}))"
        )
        for bucket in self._summaries(
            f"SELECT {key} AS id, {bucket_expr} AS bar"
            f" FROM {table} WHERE {key} BETWEEN {id_range.low} AND {id_range.high}"
        ):
            yield from self._pieces(table, key, bucket, max_rows)

    def _summaries(self, bucket_query: str) -> list[IdRange]:
        buckets = self._ask(
            "SELECT MIN(id) AS low_id, MAX(id) AS high_id, COUNT(*) AS id_count"
            f" FROM ({bucket_query}) ids GROUP BY bar"
        )
        return sorted(IdRange(*map(int, bucket)) for bucket in buckets)

    def _read(
        self, table: str, schema: StructType, above: int | None = None
    ) -> DataFrame:
        key = schema.names[0]
        ranges = self.id_ranges(table, key, above)
        if not ranges:
            return empty_dataframe(self.spark, schema)
        df = self._scan(table, [f"{key} BETWEEN {r.low} AND {r.high}" for r in ranges])
        df = df.toDF(*map(str.lower, df.columns))
        if schema == TRANSACTIONS:
            df = as_transactions(df)
        return conform_to_schema(df, schema, f"table {table}")


class JdbcDatabase(Database):
    """A database accessed over JDBC. Its driver must be on Spark's classpath."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        super().__init__(spark, connections)
        self._url = url
        self._properties = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
        self._properties.update(properties or {})

    def _ask(self, query: str) -> Sequence[Sequence]:
        df = self.spark.read.jdbc(
            self._url, f"({query}) answer", properties=self._properties
        )
        return df.collect()

    def _scan(self, table: str, predicates: Sequence[str]) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, table, predicates=list(predicates), properties=self._properties
        )
