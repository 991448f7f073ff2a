"""Tests for idempotent catalog seeding and sequential transaction IDs in the operational store."""

from datetime import datetime

import pytest

from stallbook.plans.store import Store
from stallbook.schemas import TILL_LINES
from tests import market
from tests.support import create_df, log, money, rows, sale, values

NOON = datetime(2024, 3, 18, 12)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path)).set_up(*market.first_catalogs(spark))


def test_repeated_setup_inserts_only_new_catalog_entries(spark, store):
    store.import_log(log(spark, sale(1)))
    store.set_up(*market.second_catalogs(spark))
    assert values(store.vendors.read(), "vendor_name") == [
        "Idle",
        "North",
        "South",
        "South",
    ]
    assert values(store.products.read(), "price") == [money(1), money(2.5), money(4)]
    assert rows(store.transactions.read()) == [sale(1)]


def test_record_computes_amounts_and_assigns_sequential_ids(spark, store):
    store.import_log(log(spark, sale(-4)))
    line_items = create_df(
        spark, TILL_LINES, [(NOON, 1, 2, 3), (NOON, 1, 2, 3), (None, 1, 99, 1)]
    )
    assert rows(store.record(line_items)) == [
        (1, None, 1, 99, 1, None),
        (2, "2024-03-18T12:00:00", 1, 2, 3, money(12)),
        (3, "2024-03-18T12:00:00", 1, 2, 3, money(12)),
    ]
    assert values(store.record(line_items), "transaction_id") == [4, 5, 6]
    assert values(store.transactions.read(), "transaction_id") == [-4, 1, 2, 3, 4, 5, 6]
