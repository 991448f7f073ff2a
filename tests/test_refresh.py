"""Test that refreshing from a full log copies only new data and misses no rows."""

from datetime import timedelta

import pytest

from stallbook.plans.cycle import EltCycle
from stallbook.plans.load import LoadResult
from stallbook.plans.refresh import RANGE_BITS, refresh
from stallbook.plans.store import Store
from stallbook.plans.warehouse import Warehouse
from tests import market
from tests.support import Crash, crash_before_commit, log, sale, values

DISTANT_RANGE_ID = 5 << RANGE_BITS


@pytest.fixture
def copied_ids(spark, monkeypatch):
    """Return a set that records the transaction IDs in subsequent DataFrame checkpoints."""
    df_class = type(spark.range(0))
    checkpointed_ids = set()
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        if "transaction_id" in checkpointed_df.columns:
            checkpointed_ids.update(values(checkpointed_df, "transaction_id"))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return checkpointed_ids


def test_idle_cycle_copies_no_rows_and_late_arriving_low_id_still_loads(
    spark, tmp_path, copied_ids
):
    cycle = EltCycle(spark, str(tmp_path), retry_delay=timedelta(0))

    def poll(*transactions):
        copied_ids.clear()
        run_stats = cycle.poll(
            log(spark, *market.FIRST_BATCH, *transactions),
            *market.first_catalogs(spark),
        )
        return [
            run_stats[f"{name}_rows"]
            for name in ("extracted", "rejected", "time", "fact")
        ]

    assert poll(sale(DISTANT_RANGE_ID)) == [9, 2, 6, 7]
    assert (poll(sale(DISTANT_RANGE_ID)), copied_ids) == ([0, 2, 6, 7], set())
    updated_sale = sale(DISTANT_RANGE_ID, "2024-03-09T09:00:00")
    assert (poll(updated_sale, sale(-1), sale(-2, None)), copied_ids) == (
        [0, 3, 7, 8],
        {DISTANT_RANGE_ID, -1, -2},
    )


def test_rows_are_marked_processed_only_after_successful_load(spark, warehouse):
    source_dfs = (log(spark, sale(DISTANT_RANGE_ID)), *market.first_catalogs(spark))
    with crash_before_commit("fact_sales"), pytest.raises(Crash):
        refresh(warehouse, *source_dfs)
    assert refresh(warehouse, *source_dfs).new_facts == 1


def test_refresh_from_store_reads_only_new_folders(spark, tmp_path, copied_ids):
    catalogs = market.first_catalogs(spark)
    warehouse = Warehouse(spark, f"{tmp_path}/star")

    def import_and_refresh(store_name, *transactions):
        store = Store(spark, f"{tmp_path}/{store_name}")
        store.import_log(log(spark, *transactions))
        copied_ids.clear()
        return refresh(warehouse, store.transactions.snapshot(), *catalogs), copied_ids

    assert import_and_refresh("store", sale(7), sale(8, None)) == (
        LoadResult(1, 1, 1),
        {7, 8},
    )
    assert import_and_refresh("store", sale(3)) == (LoadResult(1, 0, 1), {3})
    assert import_and_refresh("store") == (LoadResult(1, 0, 0), set())
    assert import_and_refresh("another", sale(3), sale(4)) == (
        LoadResult(0, 0, 1),
        {3, 4},
    )
