"""Test the dashboard and ad hoc SQL on a stored star schema against hand-calculated results."""

from datetime import date, datetime
from pathlib import Path

import pytest

from stallbook.plans.load import load
from stallbook.plans.warehouse import Warehouse, WarehouseNotLoadedError
from stallbook.reports import kpis, listings, recent, revenue
from stallbook.reports.analyst_sql import NotAQueryError, run_sql
from stallbook.reports.dashboard import Dashboard
from stallbook.reports.filters import SalesFilter
from tests import market
from tests.support import (
    collect_in_order,
    log,
    money,
    products,
    rows,
    sale,
    sales,
    vendors,
)

MARCH_1 = date(2024, 3, 1)
MARCH_2 = date(2024, 3, 2)
TWO_DAYS = SalesFilter(MARCH_1, MARCH_2)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    load(warehouse, log(spark, *market.FIRST_BATCH), *market.first_catalogs(spark))
    load(warehouse, log(spark, *market.SECOND_BATCH))
    return warehouse


@pytest.fixture(scope="module")
def two_days(spark, star):
    return Dashboard(spark, star.location, TWO_DAYS, catalogued_only=False)


def collect_kpis(dashboard):
    return collect_in_order(dashboard.figures(), *kpis.KPI_MEASURES)[0]


def collect_panels(dashboard):
    panels = {}
    for panel, item, value in rows(dashboard.page()):
        panels.setdefault(panel, {})[item] = value
    return panels


def test_average_ticket_excludes_null_amounts(two_days):
    assert collect_in_order(two_days.figures()) == [
        (money(39), 6, 7.8, 4, "$39.00", "6", "$7.80", "4")
    ]


def test_daily_revenue_is_sorted_by_date_and_includes_end_of_day(two_days):
    assert collect_in_order(two_days.revenue_by_day()) == [
        ("2024-03-01", MARCH_1, money(21)),
        ("2024-03-02", MARCH_2, money(18)),
    ]


def test_vendor_revenue_separates_duplicate_names_and_excludes_unknown_vendors(
    two_days,
):
    assert rows(two_days.revenue_by_vendor(), "rank_no", "vendor_name", "revenue") == [
        (1, "North", money(17)),
        (2, "South", money(8)),
        (3, "South", money(4)),
    ]


def test_product_revenue_includes_sales_from_unknown_vendors(two_days):
    ranking = rows(two_days.revenue_by_product(), "rank_no", "product_id", "revenue")
    assert ranking == [(1, 2, money(24)), (2, 1, money(15))]


def test_revenue_heatmap_and_legend(two_days):
    cells = rows(two_days.revenue_by_pair(), "vendor_id", "product_id", "revenue")
    assert cells == [
        (1, 1, money(5)),
        (1, 2, money(12)),
        (2, 2, money(4)),
        (3, 2, money(8)),
    ]
    matrix_df = two_days.revenue_matrix()
    assert rows(
        matrix_df, "vendor_id", "top_1", "top_2", "top_3", "other_products"
    ) == [
        (1, money(12), money(5), None, None),
        (2, money(4), None, None, None),
        (3, money(8), None, None, None),
    ]
    assert listings.format_for_display(matrix_df).columns[:3] == [
        "Vendor",
        "Item 2 #2",
        "Item 1 #1",
    ]
    assert revenue.matrix_legend(matrix_df) == {
        "top_1": {"product_id": 2, "product_name": "Item 2"},
        "top_2": {"product_id": 1, "product_name": "Item 1"},
    }


@pytest.mark.parametrize("newest", [100, 3])
def test_recent_sales_use_load_order_not_event_time(spark, star, monkeypatch, newest):
    monkeypatch.setattr("stallbook.reports.dashboard.NEWEST_FACTS", newest)
    display_df = listings.format_for_display(
        Dashboard(spark, star.location).recent_sales()
    )
    assert display_df.columns == [
        "Receipt #",
        "When",
        "Vendor",
        "Item",
        "Qty",
        "Line total ($)",
    ]
    assert [row[0] for row in collect_in_order(display_df)] == [10, 5, 7, 4, 3, 2, 1]


@pytest.mark.parametrize("by", [(), ("product_id",)])
def test_unknown_vendors_do_not_count_toward_recent_sales_limit(spark, by):
    orphan_rows = [
        sale(i, vendor=99) for i in range(10, 10 + 2 * recent.CANDIDATE_MARGIN)
    ]
    latest_df = recent.latest_sales(
        sales(spark, sale(1), sale(2), sale(3), *orphan_rows, sale(1000)),
        *market.first_catalogs(spark),
        load_order=["transaction_id"],
        size=3,
        by=by,
    )
    assert rows(latest_df, "row_no", "transaction_id") == [(1, 1000), (2, 3), (3, 2)]


def test_filter_options_and_row_counts_ignore_active_filter(two_days):
    assert collect_in_order(two_days.date_bounds()) == [
        (date(2024, 2, 29), date(2024, 3, 3))
    ]
    options = rows(two_days.options(), "catalog", "row_no", "entry_id")
    assert [row[1:] for row in options] == [
        (1, 1),
        (2, 2),
        (1, 4),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    assert collect_in_order(
        listings.format_for_display(two_days.row_counts()), "Area", "Rows"
    ) == [
        ("Registered vendors", 4),
        ("Menu items in catalog", 2),
        ("Distinct clock times in history", 6),
        ("Individual sale lines", 8),
    ]


def test_table_label_defaults_to_table_name(spark):
    counts_df = listings.table_row_counts(spark.sql("SELECT 3 AS rejects"))
    assert rows(counts_df) == [("rejects", "rejects", 3)]


@pytest.mark.parametrize(
    ("selection", "options", "expected"),
    [
        (TWO_DAYS, {}, (money(29), 5, 7.25, 3)),
        (SalesFilter(MARCH_2, MARCH_1), {}, (money(29), 5, 7.25, 3)),
        (SalesFilter(date_end=MARCH_1, vendor_ids=[2, 2]), {}, (money(9), 2, 4.5, 1)),
        (TWO_DAYS, {"vendor_names": ["South"]}, (money(12), 2, 6.0, 2)),
        (
            TWO_DAYS,
            {"product_names": ["Item 1"], "catalogued_only": False},
            (money(15), 2, 7.5, 2),
        ),
        (TWO_DAYS, {"vendor_names": ["Nobody"]}, (0, 0, 0, 0)),
        (SalesFilter(date_start=date(2030, 1, 1)), {}, (0, 0, 0, 0)),
    ],
)
def test_kpis_respect_filters(spark, star, selection, options, expected):
    assert (
        collect_kpis(Dashboard(spark, star.location, selection, **options)) == expected
    )


def test_page_applies_one_filter_across_panels_and_writes_no_files(spark, star):
    files_before = set(Path(star.location).rglob("*"))
    selection = SalesFilter(MARCH_2, MARCH_2)
    assert collect_panels(
        Dashboard(spark, star.location, selection, catalogued_only=False)
    ) == {
        "kpi": dict(zip(kpis.KPI_MEASURES, (18, 3, 9, 3))),
        "day": {"2024-03-02": 18},
        "vendor": {"1": None, "3": 8},
        "product": {"1": 10, "2": 8},
        "pair": {"1/2": None, "3/2": 8},
        "recent": {"7": None, "3": 8},
        "rows": {"dim_vendor": 4, "dim_product": 2, "dim_time": 6, "fact_sales": 8},
    }
    assert set(Path(star.location).rglob("*")) == files_before


# Sample data from FIXTURES.md, section 2: five prices and 30 (vendor, product, quantity) sales.
SAMPLE_PRICES = [5.0, 8.0, 4.0, 6.5, 7.0]
SAMPLE_SALES = [
    (3, 3, 4),
    (1, 3, 1),
    (2, 5, 4),
    (5, 3, 4),
    (3, 2, 4),
    (2, 2, 2),
    (2, 3, 3),
    (4, 4, 5),
    (3, 2, 3),
    (5, 5, 1),
    (5, 2, 2),
    (5, 2, 1),
    (4, 2, 2),
    (4, 3, 1),
    (4, 4, 5),
    (3, 2, 4),
    (1, 3, 1),
    (1, 4, 3),
    (2, 3, 2),
    (5, 4, 2),
    (1, 5, 3),
    (1, 5, 1),
    (4, 3, 1),
    (4, 4, 4),
    (3, 2, 5),
    (2, 2, 2),
    (1, 4, 5),
    (5, 1, 2),
    (5, 5, 5),
    (4, 5, 2),
]


def test_page_matches_expected_values_for_sample_sales(spark, tmp_path, monkeypatch):
    transactions = []
    for transaction_id, (vendor, product, quantity) in enumerate(SAMPLE_SALES, start=1):
        sold_at = f"2026-05-11T17:54:{20 + transaction_id}"
        amount = quantity * SAMPLE_PRICES[product - 1]
        transactions.append(
            sale(transaction_id, sold_at, vendor, product, quantity, amount)
        )
    catalogs = (vendors(spark, *"ABCDE"), products(spark, *SAMPLE_PRICES))
    load(Warehouse(spark, str(tmp_path)), log(spark, *transactions), *catalogs)

    monkeypatch.setattr("stallbook.reports.dashboard.NEWEST_FACTS", 25)
    panels = collect_panels(Dashboard(spark, str(tmp_path)))
    assert panels["kpi"] == dict(zip(kpis.KPI_MEASURES, (546, 30, 18.2, 5)))
    assert panels["day"] == {"2026-05-11": 546}
    assert panels["vendor"] == dict(zip("12345", (88, 80, 144, 129, 105)))
    assert panels["product"] == dict(zip("12345", (10, 200, 68, 156, 112)))
    assert (len(panels["pair"]), panels["pair"]["3/2"]) == (17, 128)
    assert sorted(map(int, panels["recent"])) == list(range(11, 31))
    assert sorted(panels["rows"].values()) == [5, 5, 30, 30]


def test_unloaded_warehouse_raises_and_empty_warehouse_returns_zeros(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(WarehouseNotLoadedError, match="run the load first"):
        Dashboard(spark, warehouse.location)
    with pytest.raises(WarehouseNotLoadedError):
        run_sql(warehouse, "SELECT 1")
    assert collect_kpis(Dashboard(spark, warehouse.create().location)) == (0, 0, 0, 0)


def test_sqlite_style_query_runs_unchanged(star):
    query = """
        SELECT printf('%02d:00', clock.hour) AS slot, MAX(clock.timestamp), SUM(line.amount)
        FROM dim_time clock JOIN fact_sales line USING (time_id)
        WHERE date(clock.timestamp) = date(?) AND line.vendor_id IN (?, ?)
        GROUP BY clock.hour
        ORDER BY slot DESC;
    """
    assert collect_in_order(run_sql(star, query, ["2024-03-02", 3, 9])) == [
        ("23:00", datetime(2024, 3, 2, 23, 59, 59, 999000), money(8)),
        ("12:00", datetime(2024, 3, 2, 12), money(10)),
    ]


@pytest.mark.parametrize(
    "ending", ["; -- that's all", ";; /* x; */\n", " /* ' */ ; -- a\n-- b"]
)
def test_allows_comments_after_trailing_semicolon(star, ending):
    query = f"SELECT count(*), 'it\\'s; -- kept' FROM fact_sales{ending}"
    assert collect_in_order(run_sql(star, query)) == [(8, "it's; -- kept")]


def test_quotes_and_braces_in_sql_values_are_treated_literally(star):
    query = "SELECT count(*), '{x}?' FROM dim_vendor WHERE vendor_name = ? -- trailing comment"
    assert collect_in_order(run_sql(star, query, ["x' OR '1'='1"])) == [(0, "{x}?")]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP TABLE fact_sales",
        "DELETE FROM fact_sales",
        "CREATE TABLE copied AS SELECT * FROM fact_sales",
        "WITH one AS (SELECT 1) INSERT INTO dim_vendor SELECT 9, 'x'",
        "FROM dim_vendor INSERT INTO dim_vendor SELECT *",
        "SELECT 1); DROP TABLE fact_sales; (SELECT 1",
        "SELECT 1; /* a */ DROP TABLE fact_sales /* b */",
        "SET spark.sql.shuffle.partitions = 1",
    ],
)
def test_rejects_mutating_statements(star, statement):
    with pytest.raises(NotAQueryError):
        run_sql(star, statement)
