"""Test exactly-once staging of IDs above the watermark and the extract-then-load cycle."""

import csv
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from stallbook.plans.cycle import EltCycle
from stallbook.plans.extract import IncrementalExtractor, ExtractRun
from stallbook.plans.steps import retry_once
from stallbook.sources.dataset import Dataset
from stallbook.sources.sales import batches
from stallbook.sources.staging_csv import HEADER
from tests import market
from tests.odd_tables import INVALID_TIMES
from tests.support import Crash, crash_before_commit, log, rows, sale, values


@pytest.fixture
def extract(spark, tmp_path):
    return IncrementalExtractor(spark, f"{tmp_path}/staging", f"{tmp_path}/state")


def make_transaction_log(spark, ids):
    return log(spark, *map(sale, ids))


def test_stages_only_ids_above_watermark(spark, extract):
    assert extract.run(log(spark, *market.FIRST_BATCH, sale(0))) == ExtractRun(
        1, None, 0, 9, 8
    )
    assert extract.run(log(spark, *market.SECOND_BATCH), 2) == ExtractRun(
        2, 2, 9, 10, 1
    )
    assert values(extract.staged(), "transaction_id") == [1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert rows(extract.run_log(), "from_id", "to_id") == [(0, 9), (9, 10)]


def test_empty_run_writes_no_file_and_preserves_watermark(spark, extract, tmp_path):
    extract.run(make_transaction_log(spark, [5]))
    files_before = set(tmp_path.rglob("*.csv"))
    assert extract.run(make_transaction_log(spark, [4, 5])) == ExtractRun(
        2, None, 5, 5, 0
    )
    assert set(tmp_path.rglob("*.csv")) == files_before


def test_staged_csv_has_header_sorted_ids_and_unmodified_text(spark, extract, tmp_path):
    raw_times = dict(enumerate(INVALID_TIMES, start=1))
    extract.run(log(spark, *(sale(i, raw_times[i]) for i in reversed(raw_times))))
    actual = {}
    for path in tmp_path.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        ids = [int(line[0]) for line in lines]
        assert ",".join(header) == HEADER
        assert ids == sorted(ids)
        actual.update(zip(ids, (line[1] for line in lines)))
    assert actual == {
        transaction_id: text or "" for transaction_id, text in raw_times.items()
    }


def test_retry_after_partial_write_stages_only_missing_rows(spark, extract):
    extract.run(make_transaction_log(spark, [1, 2]))
    extract.stage(make_transaction_log(spark, [3, 6]))
    assert extract.mark() == 2
    assert extract.run(make_transaction_log(spark, range(1, 9))) == ExtractRun(
        2, None, 2, 8, 6
    )
    assert values(extract.staged(), "transaction_id") == list(range(1, 9))


def test_blank_state_resets_watermark_without_duplicating_rows(
    spark, extract, tmp_path
):
    extract.run(make_transaction_log(spark, [1]))
    extract.run(make_transaction_log(spark, [2]))
    (tmp_path / "state" / "000000000003.json").write_text(" \n")
    assert extract.mark() == 0
    assert extract.run(make_transaction_log(spark, [1, 2, 3])).to_id == 3
    assert values(extract.staged(), "transaction_id") == [1, 2, 3]


def test_skip_to_advances_watermark_but_never_lowers_it(spark, extract):
    extract.skip_to(2)
    extract.run(make_transaction_log(spark, [1, 2, 3]))
    extract.skip_to(2)
    assert extract.mark() == 3
    assert values(extract.staged(), "transaction_id") == [3]


def test_step_is_retried_exactly_once():
    assert retry_once(Mock(side_effect=[Crash, "done"]), timedelta(0)) == "done"
    with pytest.raises(Crash):
        retry_once(Mock(side_effect=[Crash, Crash, "too late"]), timedelta(0))


def run_cycle(spark, root):
    cycle = EltCycle(spark, str(root), retry_delay=timedelta(0))
    return cycle.run(log(spark, *market.FIRST_BATCH), *market.first_catalogs(spark))


@pytest.mark.parametrize("failing", ["state/extract", "fact_sales"])
def test_cycle_recovers_from_single_extract_or_load_failure(spark, tmp_path, failing):
    with crash_before_commit(failing):
        entry = run_cycle(spark, tmp_path)
    assert (entry["extracted_rows"], entry["rejected_rows"], entry["fact_rows"]) == (
        8,
        2,
        6,
    )


def test_cycle_log_metrics_match_stored_tables(spark, tmp_path, odd_dir):
    dataset = Dataset(spark, odd_dir)
    cycle = EltCycle(spark, str(tmp_path), retry_delay=timedelta(0))
    for batch_no, batch_df in batches(dataset.feed.where("batch_no IN (2, 5)")):
        entry = cycle.run(batch_df, dataset.vendors, dataset.products, batch_no)
        star = cycle.warehouse.star()
        logged_counts = [
            entry[f"{name}_rows"] for name in ("vendor", "product", "time", "fact")
        ]
        assert logged_counts == [table.count() for table in star.tables().values()]
        assert entry["total_revenue"] == sum(
            filter(None, values(star.fact_sales, "amount"))
        )
    assert sum(values(cycle.log(), "extracted_rows")) == cycle.extract.staged().count()
    assert (
        sum(values(cycle.log(), "rejected_rows"))
        == cycle.warehouse.rejects.read().count()
    )


def test_load_does_not_run_when_extract_fails(spark, tmp_path):
    with crash_before_commit("state/extract", times=2), pytest.raises(Crash):
        run_cycle(spark, tmp_path)
    assert not (tmp_path / "warehouse").exists()


def test_single_partition_write_is_read_back_as_multiple_partitions(spark, extract):
    ids_df = spark.range(1, 750_001, numPartitions=1).toDF("transaction_id")
    transactions_df = ids_df.crossJoin(
        broadcast(log(spark, sale(1)).drop("transaction_id"))
    )
    extract.run(transactions_df, unique_ids=True)
    partition_sizes = values(
        extract.staged().groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 750_000
    assert max(partition_sizes) <= 250_000
