"""Test idempotency and crash recovery of corrections, summaries, history and compaction."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from stallbook.maintenance.compaction import compact, folder_sizes
from stallbook.maintenance.corrections import correct
from stallbook.maintenance.history import merge_snapshot, open_history
from stallbook.maintenance.queries import compact_fact_table
from stallbook.maintenance.summary import open_summary, refresh_summary
from stallbook.plans.ledger import open_ledger, record_arrivals
from stallbook.plans.load import load
from stallbook.schemas import LONG, schema_of
from stallbook.sources.catalogs import to_catalog_entries
from stallbook.storage.journal import ConcurrentWriteError
from stallbook.storage.table import Snapshot, Table, partition_of
from tests import market
from tests.support import (
    Crash,
    query_with_views,
    crash_before_commit,
    feed,
    log,
    money,
    rows,
    sale,
    vendors,
)

SALE_WITH_CHANGED_DATE = sale(4, "2024-03-05T09:00:00", amount=None)


def test_correction_moves_fact_to_new_partition_and_preserves_surrogate_key(
    spark, warehouse
):
    unaffected_folders = warehouse.fact_sales.snapshot().folders_of(
        ["2024-03-01", "2024-03-02"]
    )
    deliveries_df = feed(
        spark,
        1,
        sale(4),
        SALE_WITH_CHANGED_DATE,
        sale(4, "lost"),
        market.FIRST_BATCH[0],
        sale(20),
    )
    assert rows(correct(warehouse, deliveries_df)) == [
        (4, "updated", money(2.5)),
        (20, "inserted", None),
    ]
    corrected_snapshot = warehouse.fact_sales.snapshot()
    changed_df = corrected_snapshot.read().where("transaction_id IN (4, 20)")
    assert rows(changed_df, "sale_id", "sale_date") == [
        (4, date(2024, 3, 5)),
        (7, date(2024, 3, 1)),
    ]
    assert "2024-03-03" not in corrected_snapshot.partitions
    assert unaffected_folders <= corrected_snapshot.folders
    assert warehouse.star().revenue() == money("29.50")

    assert rows(correct(warehouse, deliveries_df)) == []
    assert load(warehouse, log(spark, sale(20))).new_facts == 0
    assert warehouse.fact_sales.snapshot() == corrected_snapshot
    assert market.integrity_violations(warehouse) == []


def test_correction_reads_only_partitions_that_have_held_the_fact(
    spark, warehouse, monkeypatch
):
    scanned_partitions = set()
    original_read_folders = Snapshot.read_folders

    def spy_read_folders(snapshot, folders):
        scanned_partitions.update(
            partition_of(folder) for folder in folders if "sale_date=" in folder
        )
        return original_read_folders(snapshot, folders)

    monkeypatch.setattr(Snapshot, "read_folders", spy_read_folders)
    correct(warehouse, feed(spark, 1, SALE_WITH_CHANGED_DATE))
    assert scanned_partitions == {"2024-03-03"}
    assert rows(correct(warehouse, feed(spark, 2, sale(4)))) == [(4, "updated", None)]
    assert scanned_partitions == {"2024-03-03", "2024-03-05"}


def recompute_aggregates(fact_table):
    grouped = fact_table.read().groupBy("sale_date", "vendor_id")
    return rows(grouped.agg(count("*"), F.sum("quantity"), F.sum("amount")))


def test_summary_refresh_applies_late_arriving_sales_and_corrections(
    spark, warehouse, tmp_path
):
    summary = open_summary(spark, f"{tmp_path}/summary")
    refresh_summary(summary, warehouse.fact_sales)
    unaffected_folders = summary.snapshot().folders_of(["2024-03-02"])

    load(warehouse, log(spark, *market.SECOND_BATCH))
    correct(warehouse, feed(spark, 1, SALE_WITH_CHANGED_DATE))
    with crash_before_commit("summary"), pytest.raises(Crash):
        refresh_summary(summary, warehouse.fact_sales)
    refresh_summary(summary, warehouse.fact_sales)
    refreshed_snapshot = summary.snapshot()
    assert rows(
        refreshed_snapshot.read().drop("last_batch_no")
    ) == recompute_aggregates(warehouse.fact_sales)
    assert unaffected_folders <= refreshed_snapshot.folders

    refresh_summary(summary, warehouse.fact_sales)
    assert summary.snapshot() == refreshed_snapshot


@pytest.mark.parametrize("by_day", [True, False])
def test_compaction_preserves_rows_even_after_crash(spark, tmp_path, by_day):
    ledger = open_ledger(spark, f"{tmp_path}/ledger", by_day=by_day)
    summary = open_summary(spark, f"{tmp_path}/summary")
    for batch_no in (1, 2):
        record_arrivals(
            ledger, feed(spark, batch_no, sale(batch_no), SALE_WITH_CHANGED_DATE)
        )
    refresh_summary(summary, ledger)
    rows_before = rows(ledger.read())

    with crash_before_commit("ledger"), pytest.raises(Crash):
        compact(ledger)
    assert rows(ledger.read()) == rows_before
    compact(ledger)
    assert rows(ledger.read()) == rows_before
    assert len(ledger.read().inputFiles()) == len(ledger.snapshot().partitions)

    record_arrivals(ledger, feed(spark, 3, sale(2), sale(3)))
    refresh_summary(summary, ledger)
    assert rows(summary.read(), "total_transactions", "last_batch_no") == [
        (1, 1),
        (3, 3),
    ]


def compact_with_concurrent_job(table, concurrent_job):
    """Compact `table`, running `concurrent_job` to completion right after compaction planning."""

    def get_sizes_then_run_job(snapshot):
        sizes = folder_sizes(snapshot)
        concurrent_job()
        return sizes

    with patch("stallbook.maintenance.compaction.folder_sizes", get_sizes_then_run_job):
        compact(table)


def test_compaction_preserves_concurrent_writes(spark, warehouse):
    fact_table = warehouse.fact_sales
    load(warehouse, log(spark, sale(20)))
    compact_with_concurrent_job(
        fact_table, lambda: load(warehouse, log(spark, sale(21)))
    )
    with pytest.raises(ConcurrentWriteError):
        compact_with_concurrent_job(
            fact_table, lambda: correct(warehouse, feed(spark, 1, sale(20, amount=1)))
        )
    inserted_df = fact_table.read().where("transaction_id >= 20")
    assert rows(inserted_df, "transaction_id", "amount") == [
        (20, money(1)),
        (21, money(2.5)),
    ]


def test_large_partition_is_compacted_into_files_with_disjoint_ranges(spark, tmp_path):
    table = Table(spark, str(tmp_path), schema_of(id=LONG)).create()
    incompressible_df = spark.range(0, 24_000, 1, 24).selectExpr("xxhash64(id) AS id")
    table.snapshot().commit(incompressible_df, arranged=True)
    assert rows(compact(table, target_bytes=64_000)) == [("all", 24)]
    compacted_snapshot = table.snapshot()
    assert rows(folder_sizes(compacted_snapshot), "files") == [(4,)]
    by_file = compacted_snapshot.read().groupBy(input_file_name().alias("file"))
    bounds = [
        bound
        for id_range in rows(by_file.agg(F.min("id"), F.max("id")).drop("file"))
        for bound in id_range
    ]
    assert bounds == sorted(bounds)

    compact(table, target_bytes=64_000)
    assert table.snapshot() == compacted_snapshot


def test_compacted_fact_table_keeps_first_delivery_per_transaction(
    spark, on_all_inputs
):
    expected_sql = "SELECT sale_date, count(*), count(*), sum(amount) FROM first_deliveries GROUP BY 1"

    def check(folder):
        daily_stats = rows(compact_fact_table(spark, folder))
        assert [row[:4] for row in daily_stats] == sorted(
            query_with_views(folder, expected_sql)
        )
        assert all(
            files_before >= files_after == 1
            for *_, files_before, files_after in daily_stats
        )

    on_all_inputs(check)


def test_history_closes_superseded_versions_and_skips_replayed_batches(spark, tmp_path):
    history = open_history(spark, str(tmp_path))
    for batch_no, names in [
        (1, ["A", None]),
        (2, ["a"]),
        (2, ["a"]),
        (1, ["A"]),
        (4, ["A", None]),
    ]:
        merge_snapshot(
            history, to_catalog_entries(vendors(spark, *names), "vendor"), batch_no
        )
    assert rows(history.read(), "entry_id", "from_batch", "to_batch", "name") == [
        (1, 1, 2, "A"),
        (1, 2, 4, "a"),
        (1, 4, None, "A"),
        (2, 1, 2, None),
        (2, 4, None, None),
    ]
