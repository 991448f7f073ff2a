"""Helpers for building test DataFrames and comparing results."""

import math
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from stallbook import schemas
from stallbook.definitions import with_shared_views
from stallbook.sources.sales import valid_sales
from stallbook.storage.journal import Journal

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def money(text):
    return None if text is None else Decimal(str(text)).quantize(Decimal("0.01"))


def sale(
    number,
    sold_at="2024-03-01T12:00:00",
    vendor=1,
    product=1,
    quantity=1,
    amount="2.50",
):
    """Build a transaction row with `number` as its transaction ID."""
    return (number, sold_at, vendor, product, quantity, money(amount))


def log(spark, *rows):
    return create_df(spark, schemas.TRANSACTIONS, rows)


def feed(spark, batch_no, *rows):
    """Build one feed batch, assigning delivery IDs in the order given."""
    received_at = datetime(2024, 3, 6)
    feed_rows = [
        (100 * batch_no + i, batch_no, received_at, *row) for i, row in enumerate(rows)
    ]
    return create_df(spark, schemas.FEED, feed_rows)


def sales(spark, *rows):
    return valid_sales(log(spark, *rows))


def vendors(spark, *names):
    """Build a vendor catalog with IDs starting at 1."""
    return create_df(spark, schemas.VENDORS, list(enumerate(names, start=1)))


def products(spark, *prices):
    """Build a product catalog with IDs starting at 1."""
    entries = [
        (n, f"Item {n}", money(price)) for n, price in enumerate(prices, start=1)
    ]
    return create_df(spark, schemas.PRODUCTS, entries)


def collect_in_order(result, *columns):
    """Collect rows as tuples, preserving their order."""
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return [(value is not None, value) for value in non_float_values]


def rows(result, *columns):
    """Collect rows as tuples, sorted by their non-float values with nulls first."""
    return sorted(collect_in_order(result, *columns), key=_sort_key)


def values(result, column):
    return [value for (value,) in rows(result, column)]


def run_duckdb(folder, query):
    """Run a DuckDB query against the Parquet tables in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'America/Chicago'")
    for file in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection.execute(query)


def query_with_views(folder, query):
    """Run a query with access to the shared views, such as `sales`, and return its rows."""
    return run_duckdb(folder, with_shared_views(query)).fetchall()


def assert_matches_sql(result, folder, query):
    cursor = run_duckdb(folder, query)
    assert result.columns == [column[0] for column in cursor.description]
    expected = sorted(cursor.fetchall(), key=_sort_key)
    actual = rows(result)
    assert len(actual) == len(expected), folder
    for got, wanted in zip(actual, expected):
        assert all(map(_same, got, wanted)), f"{folder}: {got} is not {wanted}"


def _same(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def reference_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for edge in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


def get_physical_plan(result):
    """Return the physical plan, which is the final AQE plan after an action on `result`."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_row_counts(result):
    """Execute `result` and return the number of rows written by each shuffle."""

    def collect_counts(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        children = node.children()
        counts = [
            count
            for i in range(children.size())
            for count in collect_counts(children.apply(i))
        ]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        return counts

    result.collect()
    return collect_counts(result._jdf.queryExecution().executedPlan())


def assert_scalable_plan(result):
    """Assert that the plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    plan = get_physical_plan(result)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    assert not re.search(
        r"Window .*\n(.*(Sort|Stage).*\n)+.*Exchange SinglePartition", plan
    ), plan


class Crash(Exception):
    """A failure injected by a test."""


def crash_before_commit(name, times=1):
    """Fail the next `times` commits to the table or log `name`, after their data is written."""
    original_add = Journal.add
    failures = [Crash(name)] * times

    def flaky_add(journal, number, entry):
        is_target = journal.folder.path.removesuffix("/manifests").endswith(name)
        if failures and is_target and entry.get("folders") != []:
            raise failures.pop()
        original_add(journal, number, entry)

    return patch.object(Journal, "add", flaky_add)
