"""Tests for reading Parquet tables, databases and staging files."""

import os
import sqlite3
from contextlib import closing
from datetime import datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from stallbook.schemas import TRANSACTIONS, MissingColumnsError
from stallbook.sources.database import JdbcDatabase
from stallbook.sources.dataset import read_parquet
from stallbook.sources.sqlite import SqliteDatabase
from stallbook.sources.staging_csv import HEADER
from stallbook.sources.staging_lines import ingest_lines, read_lines
from tests import market
from tests.support import log, money, rows, sale, values

SPARSE_IDS = [-(2**62), -3, 0, *range(1, 400), *range(5 * 10**9, 5 * 10**9 + 398)]


def insert_sales(path, ids):
    with closing(sqlite3.connect(path)) as connection, connection:
        insert_sql = "INSERT OR IGNORE INTO transactions (transaction_id) VALUES (?)"
        connection.executemany(
            insert_sql, [(transaction_id,) for transaction_id in ids]
        )


def test_missing_parquet_column_raises(spark, tmp_path):
    log(spark, sale(1)).drop("quantity").write.parquet(f"{tmp_path}/log")
    with pytest.raises(MissingColumnsError, match="quantity"):
        read_parquet(spark, f"{tmp_path}/log", TRANSACTIONS)


def test_sqlite_snapshot_returns_typed_rows_without_modifying_file(spark, sqlite_file):
    original_bytes = sqlite_file.read_bytes()
    transactions, vendors, products = SqliteDatabase(
        spark, str(sqlite_file), 2
    ).snapshot()
    assert rows(transactions) == market.FIRST_BATCH
    assert [rows(vendors), rows(products)] == list(
        map(rows, market.first_catalogs(spark))
    )
    assert sqlite_file.read_bytes() == original_bytes


def test_uncastable_value_is_read_as_null(spark, sqlite_file):
    with closing(sqlite3.connect(sqlite_file)) as connection, connection:
        connection.execute(
            "INSERT INTO transactions VALUES (10, 7, 'seven', 1, 1, 0.1 + 0.2)"
        )
    snapshot = SqliteDatabase(spark, str(sqlite_file), 1).snapshot(mark=9)
    assert rows(snapshot.transactions) == [(10, "7", None, 1, 1, money("0.30"))]


def test_snapshot_excludes_concurrent_inserts(spark, sqlite_file):
    class ConcurrentInsertDatabase(SqliteDatabase):
        def _scan(self, table, conditions):
            insert_sales(sqlite_file, [50])
            return super()._scan(table, conditions)

    snapshot = ConcurrentInsertDatabase(spark, str(sqlite_file), 2).snapshot(mark=6)
    assert values(snapshot.transactions, "transaction_id") == [7, 8, 9]


def test_id_ranges_are_balanced_for_sparse_ids(spark, sqlite_file):
    insert_sales(sqlite_file, SPARSE_IDS)
    ranges = SqliteDatabase(spark, str(sqlite_file), 4).id_ranges(
        "transactions", "transaction_id"
    )
    partitions = [
        [key for key in SPARSE_IDS if id_range.low <= key <= id_range.high]
        for id_range in ranges
    ]
    assert [key for partition in partitions for key in partition] == SPARSE_IDS
    assert all(150 <= len(partition) <= 250 for partition in partitions)


def test_sqlite_computes_id_ranges_without_sorting(spark, sqlite_file):
    plan_steps = []

    class PlanRecordingDatabase(SqliteDatabase):
        def _ask(self, query):
            plan_steps.extend(
                step for *_, step in super()._ask(f"EXPLAIN QUERY PLAN {query}")
            )
            return super()._ask(query)

    insert_sales(sqlite_file, SPARSE_IDS)
    database = PlanRecordingDatabase(spark, str(sqlite_file), 4)
    ranges = database.id_ranges("transactions", "transaction_id", above=0)
    row_counts = [
        sum(id_range.low <= key <= id_range.high for key in SPARSE_IDS)
        for id_range in ranges
    ]
    assert [id_range.rows for id_range in ranges] == row_counts
    assert sum(row_counts) == sum(key > 0 for key in SPARSE_IDS)
    assert plan_steps and not [step for step in plan_steps if "TEMP B-TREE" in step]


def test_missing_sqlite_file_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SqliteDatabase(spark, f"{tmp_path}/absent.db")


def test_jdbc_reads_sales_above_watermark(spark, tmp_path):
    # Derby runs embedded in Spark's own process, so there is no server to start.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{tmp_path}/derby.log"
    )
    url = "jdbc:derby:memory:sales;create=true"
    transactions = log(spark, *map(sale, SPARSE_IDS))
    timestamped_df = transactions.withColumn(
        "timestamp", col("sold_at").cast("timestamp_ntz")
    ).drop("sold_at")
    tables = (timestamped_df, *market.first_catalogs(spark))
    for name, table in zip(("transactions", "vendors", "products"), tables):
        table.toDF(*map(str.upper, table.columns)).write.jdbc(url, name)

    snapshot = JdbcDatabase(spark, url, connections=3).snapshot(mark=0)
    assert rows(snapshot.transactions) == [sale(key) for key in SPARSE_IDS if key > 0]
    assert snapshot.transactions.select(spark_partition_id()).distinct().count() == 3
    assert rows(snapshot.products) == rows(tables[2])


def test_ingest_deduplicates_staged_lines_keeping_latest(spark, tmp_path):
    # Synthetic files. z.csv sorts last by name, but is the oldest and ends in a truncated line.
    files = {
        "z.csv": "1,2024-03-01T12:00:00,1,1,1,2.5\r\n2,2024-03-01T12:00:01,1,1,1,1\r\n3,2024-03",
        "empty.csv": "",
        "a.csv": f"{HEADER}\n2,2024-03-01T12:00:01,1,1,1,12\n\n2,2024-03-01T12:00:01,,1,1,12.75\n",
    }
    (tmp_path / "staging").mkdir()
    for mtime, (name, text) in enumerate(files.items(), start=1):
        (tmp_path / "staging" / name).write_bytes(text.encode())
        os.utime(tmp_path / "staging" / name, (mtime, mtime))

    sales = ingest_lines(read_lines(spark, f"{tmp_path}/staging"), f"{tmp_path}/out")
    assert rows(sales.drop("file_name")) == [
        (1, datetime(2024, 3, 1, 12), 1, 1, 1, money(2.5), 1),
        (2, datetime(2024, 3, 1, 12, 0, 1), None, 1, 1, money(12.75), 3),
    ]
    [(line_id, file_name, raw_line)] = rows(
        spark.read.parquet(f"{tmp_path}/out/bad_lines")
    )
    assert (line_id, os.path.basename(file_name), raw_line) == (3, "z.csv", "3,2024-03")
