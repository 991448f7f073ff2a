"""Test saved dashboard filters on `market.FIRST_BATCH` against hand-computed results."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from stallbook.plans.warehouse import Warehouse, WarehouseNotLoadedError
from stallbook.reports import kpis, queries
from stallbook.reports.dashboard import Dashboard, build_saved_dashboards
from stallbook.schemas import SAVED_FILTERS
from tests import market
from tests.support import create_df, collect_in_order, rows

MARCH_1, MARCH_2, MARCH_3 = (date(2024, 3, day) for day in (1, 2, 3))
FILTERS = [
    (1, MARCH_3, None, None, [], None),  # incomplete date range
    (
        2,
        MARCH_2,
        MARCH_1,
        MARCH_3,
        ["South", "South", None],
        None,
    ),  # reversed range, shared vendor name
    (
        3,
        None,
        MARCH_1,
        MARCH_2,
        None,
        ["Item 1"],
    ),  # single day, with an unknown vendor's sale
    (4, None, None, None, ["Nobody", "north"], None),  # only unknown names
    (5, None, None, None, ["North"], ["Item 2"]),  # single sale with a null amount
]
EXPECTED_METRICS = [
    (1, 29.5, 6, 5.9, 4),
    (2, 12, 2, 6.0, 2),
    (3, 10, 1, 10.0, 1),
    (4, 0, 0, 0.0, 0),
    (5, 0, 1, 0.0, 1),
]
EXPECTED_RECENT_IDS = {1: [7, 4, 3, 2, 1], 2: [3, 2], 3: [], 4: [], 5: [7]}


@pytest.fixture
def saved_answer(answer):
    return partial(
        answer, pos_transactions=market.FIRST_BATCH, dashboard_filters=FILTERS
    )


def test_resolves_date_range_for_each_filter(saved_answer):
    assert saved_answer(queries.filter_default_range) == [
        (1, MARCH_1, MARCH_3, 6),
        (2, MARCH_1, MARCH_2, 5),
        (3, MARCH_2, MARCH_2, 3),
        (4, MARCH_1, MARCH_3, 6),
        (5, MARCH_1, MARCH_3, 6),
    ]


def test_name_filter_selects_all_ids_with_exact_name_match(saved_answer):
    assert saved_answer(queries.filter_by_name) == [
        (2, "vendor", 2, "South", 1),
        (2, "vendor", 3, "South", 1),
        (3, "product", 1, "Item 1", 3),
        (5, "product", 2, "Item 2", 3),
        (5, "vendor", 1, "North", 3),
    ]


def test_filter_with_only_unknown_names_matches_no_sales(saved_answer):
    assert saved_answer(queries.kpi_by_saved_filter) == EXPECTED_METRICS


def test_recent_sales_exclude_unknown_vendors(saved_answer):
    assert [row[:3] for row in saved_answer(queries.recent_sales_by_saved_filter)] == [
        (filter_id, *rank_and_id)
        for filter_id, ids in EXPECTED_RECENT_IDS.items()
        for rank_and_id in enumerate(ids, start=1)
    ]


@pytest.mark.parametrize("at", range(3))
def test_warehouse_dashboard_applies_saved_filter(spark, first_load, at):
    dashboard = Dashboard.of_saved(
        spark, first_load, dict(zip(SAVED_FILTERS.names, FILTERS[at]))
    )
    assert collect_in_order(dashboard.figures(), *kpis.KPI_MEASURES) == [
        EXPECTED_METRICS[at][1:]
    ]
    assert [row[1] for row in rows(dashboard.recent_sales())] == EXPECTED_RECENT_IDS[
        at + 1
    ]


def test_builds_charts_for_multiple_filters_without_writing_files(spark, first_load):
    files_before = set(Path(first_load).rglob("*"))
    filters_df = create_df(spark, SAVED_FILTERS, FILTERS[2:])
    charts_df = build_saved_dashboards(Warehouse(spark, first_load), filters_df)
    assert rows(charts_df) == [
        (3, "day", "2024-03-02", 1, 10),
        (3, "product", "1", 1, 10),
        (3, "total", "all", 1, 10),
        (4, "total", "all", 0, 0),
        (5, "day", "2024-03-02", 1, None),
        (5, "pair", "1/2", 1, None),
        (5, "product", "2", 1, None),
        (5, "total", "all", 1, 0),
        (5, "vendor", "1", 1, None),
    ]
    assert charts_df.dtypes[3:] == [
        ("total_transactions", "bigint"),
        ("revenue", "decimal(38,2)"),
    ]
    assert set(Path(first_load).rglob("*")) == files_before


def test_unloaded_warehouse_raises_and_empty_warehouse_returns_zero_totals(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    filters_df = create_df(spark, SAVED_FILTERS, FILTERS[:1])
    with pytest.raises(WarehouseNotLoadedError):
        build_saved_dashboards(warehouse, filters_df)
    assert rows(build_saved_dashboards(warehouse.create(), filters_df)) == [
        (1, "total", "all", 0, 0)
    ]
