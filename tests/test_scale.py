"""Tests for scalability, data skew handling and task retries."""

import re
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import input_file_name, spark_partition_id

from stallbook.definitions import get_sql_definition
from stallbook.maintenance.corrections import correct
from stallbook.plans.extract import IncrementalExtractor
from stallbook.plans.load import LoadResult, load
from stallbook.plans.steps import run_concurrently
from stallbook.plans.time_dimension import add_times
from stallbook.plans.warehouse import Warehouse
from stallbook.registry import discover_queries
from stallbook.reports import kpis, listings
from stallbook.reports.filters import SalesFilter
from stallbook.reports.queries import filter_sales
from stallbook.schemas import DATED_SALE
from stallbook.session import changed_settings
from stallbook.sources.sales import as_transactions, valid_sales
from stallbook.storage.table import Snapshot, Table
from tests import market
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    log,
    get_physical_plan,
    rows,
    values,
)

NUM_SALES = 36_000
# Lower the AQE size thresholds so that Spark partitions this small dataset like a large one.
SMALL_PARTITION_CONF = {
    **NO_BROADCASTS,
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def skewed_sales(spark):
    """Yield sales where a third of the rows share the same vendor, product and timestamp."""
    transactions = spark.range(0, NUM_SALES, 1, 12).selectExpr(
        "id AS transaction_id",
        """if(id % 3 = 0, '2024-03-01T12:00:00',
              printf('2024-03-%02dT09:00:00.%06d', 2 + id % 8, id)) AS sold_at""",
        "if(id % 3 = 0, 7, id % 1000) AS vendor_id",
        "if(id % 3 = 0, 1, id % 500) AS product_id",
        "xxhash64(id) AS quantity",
        "CAST(hash(id) AS decimal(18,2)) AS amount",
    )
    with changed_settings(spark, SMALL_PARTITION_CONF):
        yield valid_sales(transactions)


def get_max_partition_share(df, partition_col):
    row_counts = values(df.checkpoint().groupBy(partition_col).count(), "count")
    assert sum(row_counts) == NUM_SALES
    return max(row_counts) / NUM_SALES


def test_time_dimension_join_handles_timestamp_skew(spark, skewed_sales, tmp_path):
    days = [f"2024-03-0{day}" for day in range(1, 10)]
    times = add_times(
        Warehouse(spark, str(tmp_path)).dim_time, skewed_sales, NUM_SALES, days
    )
    joined_df = times.joined_to(skewed_sales)
    with changed_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert get_max_partition_share(joined_df, spark_partition_id()) < 0.1
    assert rows(joined_df.groupBy("time_id").count().where("count > 1")) == [
        (1, NUM_SALES // 3)
    ]


def test_corrections_handle_timestamp_skew(spark, skewed_sales, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))
    original_commit = Snapshot.commit
    shares = []

    def record_fact_skew(snapshot, df, **options):
        if snapshot.table is warehouse.fact_sales:
            shares.append(get_max_partition_share(df, spark_partition_id()))
        else:
            original_commit(snapshot, df, **options)

    monkeypatch.setattr(Snapshot, "commit", record_fact_skew)
    with changed_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        correct(
            warehouse,
            as_transactions(skewed_sales.withColumnRenamed("sale_time", "sold_at")),
        )
    assert max(shares) < 0.1


def test_catalog_join_handles_vendor_skew_without_broadcast(spark, skewed_sales):
    vendors = spark.range(1000).selectExpr(
        "id + 0 AS vendor_id", "'Stall' AS vendor_name"
    )
    products = spark.range(500).selectExpr(
        "id + 0 AS product_id", "'Item' AS product_name"
    )
    denormalized_df = listings.denormalize_sales(skewed_sales, vendors, products)
    assert get_max_partition_share(denormalized_df, spark_partition_id()) < 0.1


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, skewed_sales, tmp_path
):
    table = Table(spark, str(tmp_path), DATED_SALE, "sale_date").create()
    table.snapshot().commit(skewed_sales)
    assert (
        get_max_partition_share(
            table.read().select(input_file_name().alias("file")), "file"
        )
        < 0.1
    )


def test_queries_match_sql_with_broadcast_disabled(spark, odd_dir, many_partitions):
    def make_check(name):
        query = discover_queries()[name]
        return lambda: assert_matches_sql(
            query(spark, odd_dir), odd_dir, get_sql_definition(query)
        )

    query_names = (
        "apply_corrections",
        "double_ring_suspects",
        "frequent_menu_sets",
        "kpi_by_saved_filter",
        "load_rejects",
        "load_star_restart",
        "ticket_outliers",
        "transaction_id_gaps",
        "weekly_vendor_ranking",
    )
    with changed_settings(spark, NO_BROADCASTS):
        run_concurrently(spark, *map(make_check, query_names))


def test_sales_filter_uses_pruning_and_predicate_pushdown(warehouse):
    sales_filter = SalesFilter(date(2024, 3, 2), date(2024, 3, 2), vendor_ids=(1, 3))
    plan = get_physical_plan(
        kpis.figure("total_revenue", warehouse.fact_sales.read(), sales_filter)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*sale_date#\d+ >= 2024-03-02", plan)
    assert "PushedFilters: [In(vendor_id, [1,3])]" in plan
    assert "ReadSchema: struct<vendor_id:bigint,amount:decimal(18,2)>" in plan


def test_filters_share_single_scan_with_predicate_pushdown(spark, small_dir):
    plan = get_physical_plan(filter_sales(spark, small_dir))
    assert plan.count("FileScan") == plan.count("RLIKE") == 1
    assert "GreaterThanOrEqual(sold_at,2023-12-11)" in plan


def fail_first_task_attempt(transactions):
    """Return the same rows, failing each task's first attempt after it emits its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up by the test")

    return transactions.mapInArrow(yield_then_fail, transactions.schema)


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, tmp_path, first_load
):
    flaky_df = fail_first_task_attempt(log(spark, *market.FIRST_BATCH))
    extractor = IncrementalExtractor(spark, f"{tmp_path}/staging", f"{tmp_path}/state")
    assert extractor.run(flaky_df, unique_ids=True).row_count == 8
    assert rows(extractor.staged().drop("from_id")) == market.FIRST_BATCH

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert load(warehouse, flaky_df, *market.first_catalogs(spark)) == LoadResult(
        2, 5, 6
    )
    assert market.collect_warehouse_rows(warehouse) == market.collect_warehouse_rows(
        Warehouse(spark, first_load)
    )
