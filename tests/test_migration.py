"""Test that migration preserves valid legacy facts and keys. The data defects are synthetic."""

import pytest

from stallbook.plans.load import load
from stallbook.plans.migration import (
    WarehouseInUseError,
    left_behind,
    migrate,
    read_facts_with_origin,
)
from stallbook.plans.warehouse import Warehouse
from stallbook.schemas import LEGACY_FACTS, LEGACY_TIMES, PRODUCTS, VENDORS
from stallbook.sources.dataset import LegacyStar
from tests import market
from tests.support import Crash, crash_before_commit, create_df, log, money, rows, sale

NOON = "2024-03-01T12:00:00"
DAWN = "2024-03-01T06:00:00"
TIMES = [
    (3, f"{NOON}.000"),
    (5, NOON),
    (5, "?"),
    (2, NOON),
    (2, DAWN),
    (None, DAWN),
    (9, None),
]

# Keyed by (sale_id, transaction_id, time_id).
EXPECTED_REJECT_REASONS = {
    (10, 1, 5): None,
    (11, 1, 3): "repeated_transaction",
    (12, 2, 3): "shared_sale_id",
    (12, None, 3): "no_transaction_id",
    (None, 3, 3): "no_sale_id",
    (13, 4, 2): "no_usable_time",
    (14, 4, 3): None,
    (40, 5, None): "no_usable_time",
}


@pytest.fixture
def old_star(spark):
    facts = [
        (*keys, 1, None, 1, money(1)) for keys in [*EXPECTED_REJECT_REASONS, (10, 1, 5)]
    ]
    return LegacyStar(
        create_df(spark, LEGACY_FACTS, facts),
        create_df(spark, LEGACY_TIMES, TIMES),
        create_df(
            spark, VENDORS, [(1, "Old"), (1, "Older"), (None, "Nobody"), (7, "Gone")]
        ),
        create_df(spark, PRODUCTS, []),
    )


def test_migration_resumes_after_crash_and_later_loads_continue_key_sequence(
    spark, tmp_path, old_star
):
    warehouse = Warehouse(spark, str(tmp_path))
    with crash_before_commit("fact_sales"), pytest.raises(Crash):
        migrate(warehouse, old_star)
    migrate(warehouse, old_star)
    load(warehouse, log(spark, sale(1), sale(2, DAWN)), *market.first_catalogs(spark))
    load(warehouse, log(spark, sale(3)))

    facts_df = read_facts_with_origin(warehouse)
    assert rows(
        facts_df, "sale_id", "transaction_id", "time_id", "amount", "migrated"
    ) == [
        (10, 1, 3, 1, True),
        (14, 4, 3, 1, True),
        (41, 2, 10, 2.5, False),
        (42, 3, 3, 2.5, False),
    ]
    quarantined = {row[:3]: row[-1] for row in rows(left_behind(warehouse).read())}
    assert quarantined == {
        keys: reason for keys, reason in EXPECTED_REJECT_REASONS.items() if reason
    }
    vendor_names = [name for _, name in rows(warehouse.dim_vendor.read())]
    assert vendor_names == ["Old", "South", "South", "Idle", "Gone"]
    assert (warehouse.star().revenue(), market.integrity_violations(warehouse)) == (
        7,
        [],
    )

    snapshots_before = [table.snapshot() for table in warehouse.tables().values()]
    migrate(warehouse, old_star)
    assert [
        table.snapshot() for table in warehouse.tables().values()
    ] == snapshots_before


def test_migration_rejects_warehouse_with_existing_keys(warehouse, old_star):
    with pytest.raises(WarehouseInUseError):
        migrate(warehouse, old_star)
