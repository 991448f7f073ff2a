"""Test that the star schema load is insert-only, assigns contiguous keys and is safe to retry."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from stallbook.plans.load import LoadResult, load
from stallbook.plans.merge import find_match_candidates
from stallbook.plans.warehouse import Warehouse
from stallbook.schemas import CLOCK_TIME, MissingColumnsError
from tests import market
from tests.support import (
    Crash,
    crash_before_commit,
    feed,
    log,
    money,
    rows,
    sale,
    values,
)


def load_second_batch(warehouse):
    batch_df = log(
        warehouse.spark, *market.SECOND_BATCH, sale(11, "2024-02-30T00:00:00")
    )
    return load(warehouse, batch_df, *market.second_catalogs(warehouse.spark))


@pytest.fixture(scope="module")
def loaded_twice(spark, first_load, tmp_path_factory):
    warehouse_dir = shutil.copytree(
        first_load, tmp_path_factory.mktemp("twice") / "warehouse"
    )
    warehouse = Warehouse(spark, str(warehouse_dir))
    assert load_second_batch(warehouse) == LoadResult(
        rejected_rows=1, new_times=1, new_facts=2
    )
    return warehouse


def test_surrogate_keys_continue_across_loads_and_existing_facts_are_unchanged(
    loaded_twice,
):
    facts = rows(
        loaded_twice.fact_sales.read(), "sale_id", "transaction_id", "time_id", "amount"
    )
    assert facts == [
        (1, 1, 1, money(5)),
        (2, 2, 1, money(4)),
        (3, 3, 4, money(8)),
        (4, 4, 5, money(2.5)),
        (5, 6, 2, money(10)),
        (6, 7, 3, None),
        (7, 5, 6, money(5)),
        (8, 10, 1, money(12)),
    ]
    assert loaded_twice.star().revenue() == money("46.50")
    assert market.integrity_violations(loaded_twice) == []


def test_late_arriving_timestamp_gets_next_key_and_calendar_fields(loaded_twice):
    times = rows(loaded_twice.dim_time.read(), *CLOCK_TIME.names)
    assert times[-1] == (6, datetime(2024, 2, 29, 8), 8, 29, 2, 2024)


def test_dimensions_keep_first_seen_values(loaded_twice):
    assert rows(loaded_twice.dim_vendor.read()) == [
        (1, "North"),
        (2, "South"),
        (3, "South"),
        (4, "Idle"),
    ]
    prices = rows(loaded_twice.dim_product.read(), "product_id", "price")
    assert prices == [(1, money(2.5)), (2, money(4)), (3, money(1))]


def test_invalid_rows_are_rejected_with_reason(loaded_twice):
    assert rows(loaded_twice.rejects.read(), "transaction_id", "sold_at", "reason") == [
        (8, None, "missing"),
        (9, "garbage", "malformed"),
        (11, "2024-02-30T00:00:00", "impossible"),
    ]


def test_repeated_load_commits_nothing(spark, warehouse):
    snapshots_before = [table.snapshot() for table in warehouse.tables().values()]
    result = load(
        warehouse, log(spark, *market.FIRST_BATCH), *market.first_catalogs(spark)
    )
    assert result == LoadResult(rejected_rows=2, new_times=0, new_facts=0)
    assert [
        table.snapshot() for table in warehouse.tables().values()
    ] == snapshots_before


@pytest.mark.parametrize(
    "table", ["rejects", "dim_product", "dim_time", "fact_sales", "loaded_ids"]
)
def test_rerun_recovers_from_crash_before_any_table_commit(
    warehouse, loaded_twice, table
):
    with crash_before_commit(table), pytest.raises(Crash):
        load_second_batch(warehouse)
    assert None not in values(warehouse.star().timed_facts(), "sale_time")

    load_second_batch(warehouse)
    assert market.collect_warehouse_rows(warehouse) == market.collect_warehouse_rows(
        loaded_twice
    )


SALE_STRATEGY = st.builds(
    sale,
    st.sampled_from([-(2**63), -1, 0, 1, 2, 3, 2**63 - 1]),
    st.sampled_from(
        [None, "2024-03-10T02:30:00", "2024-03-10T02:30:00.0", "0001-01-01T00:00:01"]
    ),
    amount=st.sampled_from([None, "1", "-2.5"]),
)


@settings(max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(st.lists(SALE_STRATEGY, min_size=3, max_size=8), min_size=2, max_size=3)
)
def test_batch_loads_match_row_by_row_reference(spark, tmp_path_factory, batches):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("batches")))
    time_ids, expected_facts = {}, {}
    for batch_no, batch in enumerate(batches):
        load(warehouse, feed(spark, batch_no, *batch))
        valid_rows = [
            (row[0], datetime.fromisoformat(row[1]), row[-1]) for row in batch if row[1]
        ]
        for sale_time in sorted(sale_time for _, sale_time, _ in valid_rows):
            time_ids.setdefault(sale_time, len(time_ids) + 1)
        for transaction_id, sale_time, amount in sorted(
            valid_rows, key=lambda row: row[0]
        ):
            expected_facts.setdefault(
                transaction_id,
                (len(expected_facts) + 1, transaction_id, time_ids[sale_time], amount),
            )

    actual_facts = rows(
        warehouse.fact_sales.read(), "sale_id", "transaction_id", "time_id", "amount"
    )
    assert actual_facts == list(expected_facts.values())
    assert dict(rows(warehouse.dim_time.read(), "sale_time", "time_id")) == time_ids


def test_rejected_id_loads_when_redelivered_with_valid_data(spark, warehouse):
    assert load(warehouse, log(spark, sale(8), sale(8), sale(-1))).new_facts == 2
    assert rows(warehouse.fact_sales.read(), "sale_id", "transaction_id")[6:] == [
        (7, -1),
        (8, 8),
    ]


def test_batch_with_only_new_ids_skips_loaded_ids_scan(spark, warehouse):
    snapshot = warehouse.loaded_ids.snapshot()
    assert find_match_candidates(snapshot, log(spark, sale(100))).inputFiles() == []
    assert values(
        find_match_candidates(snapshot, log(spark, sale(3), sale(100))),
        "transaction_id",
    ) == [3]


def test_missing_source_column_is_named_in_error(spark, warehouse):
    with pytest.raises(MissingColumnsError, match="amount"):
        load(warehouse, log(spark, sale(20)).drop("amount"))


def test_integrity_check_detects_duplicated_data_file(warehouse):
    data_file = next(
        Path(warehouse.fact_sales.location).glob("data/*/*2024-03-03/*.parquet")
    )
    shutil.copy(data_file, data_file.with_name("copy.parquet"))
    assert market.integrity_violations(warehouse) == [
        ("fact_sales", "rows_miscounted", 1),
        ("fact_sales", "sale_id_repeated", 1),
        ("fact_sales", "transaction_id_repeated", 1),
    ]
