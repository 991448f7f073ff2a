"""Test insight queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

from stallbook.insights import queries
from tests.support import sale


def make_march_date(day, hour=None):
    return date(2024, 3, day) if hour is None else datetime(2024, 3, day, hour)


def test_scorecards_include_all_vendors_and_break_best_day_ties_by_earliest_date(
    answer,
):
    transactions = [
        sale(1, "2024-03-02T09:00:00", amount=4),
        sale(2, "2024-03-01T09:00:00", product=9, amount=4),
        sale(3, "2024-03-03T09:00:00", product=None, amount=None),
        sale(4, vendor=2, amount=None),
    ]
    assert answer(queries.vendor_scorecards, transactions) == [
        (
            1,
            "North",
            3,
            8,
            4.0,
            2,
            3,
            make_march_date(1, 9),
            make_march_date(3, 9),
            make_march_date(1),
        ),
        (
            2,
            "South",
            1,
            0,
            0.0,
            1,
            1,
            make_march_date(1, 12),
            make_march_date(1, 12),
            None,
        ),
        (3, "South", 0, 0, 0.0, 0, 0, None, None, None),
        (4, "Idle", 0, 0, 0.0, 0, 0, None, None, None),
    ]


def test_peak_hour_tie_prefers_monday_over_sunday(answer):
    transactions = [
        *(sale(transaction_id, "2024-03-03T09:59:59") for transaction_id in (1, 2)),
        sale(3, "2024-03-04T23:00:00", amount=None),
        sale(4, "2024-03-11T23:30:00", amount=None),
        sale(5, "2024-03-04T08:00:00"),
        sale(6, vendor=9),
    ]
    assert answer(queries.vendor_peak_hours, transactions) == [
        (1, 1, 8, 1, 2.5, 0.2, False),
        (1, 1, 23, 2, None, 0.4, True),
        (1, 7, 9, 2, 5, 0.4, False),
    ]


def test_top_products_include_refunds_and_have_null_share_of_negative_revenue(answer):
    product_amounts = [(3, 2), (2, 7), (2, -2), (1, 2), (4, 1), (9, 100)]
    transactions = [
        sale(i, product=product, amount=amount)
        for i, (product, amount) in enumerate(product_amounts)
    ]
    transactions.append(sale(9, vendor=2, amount=-1))
    products = [(1, "Tea", None), (2, "Pie", None), (3, "Pie", None), (4, None, None)]
    assert answer(
        queries.top_products_per_vendor, transactions, pos_products=products
    ) == [
        (1, 1, 2, "Pie", 5, 0.5),
        (1, 2, 1, "Tea", 2, 0.2),
        (1, 3, 3, "Pie", 2, 0.2),
        (2, 1, 1, "Tea", -1, None),
    ]


def test_weekly_ranking_spans_year_boundary_and_gives_ties_equal_rank(answer):
    transactions = [
        sale(1, "2024-12-30T00:00:00", vendor=1, amount=2),
        sale(2, "2025-01-05T23:59:59", vendor=1, amount=3),
        sale(3, "2025-01-01T12:00:00", vendor=2, amount=5),
        sale(4, "2024-12-31T12:00:00", vendor=3, amount=1),
        sale(5, "2025-01-06T00:00:00", vendor=3, amount=9),
        sale(6, "2025-01-07T12:00:00", vendor=1, amount=1),
        sale(7, "2025-01-20T12:00:00", vendor=1, amount=1),
    ]
    assert answer(queries.weekly_vendor_ranking, transactions) == [
        (date(2024, 12, 30), 1, 5, 1, None),
        (date(2024, 12, 30), 2, 5, 1, None),
        (date(2024, 12, 30), 3, 1, 3, None),
        (date(2025, 1, 6), 1, 1, 2, -1),
        (date(2025, 1, 6), 3, 9, 1, 2),
        (date(2025, 1, 20), 1, 1, 1, None),
    ]


def test_calendar_rollup_sums_sales_and_counts_distinct_vendors(answer):
    transactions = [
        sale(1, "2023-12-31T23:59:59", amount=1),
        sale(2, "2024-01-01T00:00:00", amount=3),
        sale(3, "2024-01-01T09:00:00", vendor=None, amount=None),
    ]
    assert answer(queries.revenue_calendar_rollup, transactions) == [
        ("all", "all", 3, 4, 2.0, 1),
        ("day", "2023-12-31", 1, 1, 1.0, 1),
        ("day", "2024-01-01", 2, 3, 3.0, 1),
        ("hour", "2023-12-31T23", 1, 1, 1.0, 1),
        ("hour", "2024-01-01T00", 1, 3, 3.0, 1),
        ("hour", "2024-01-01T09", 1, 0, 0.0, 0),
        ("month", "2023-12", 1, 1, 1.0, 1),
        ("month", "2024-01", 2, 3, 3.0, 1),
        ("year", "2023", 1, 1, 1.0, 1),
        ("year", "2024", 2, 3, 3.0, 1),
    ]


def test_trailing_week_window_uses_calendar_days(answer):
    transactions = [
        sale(1, "2024-03-01T12:00:00", amount=1),
        sale(2, "2024-03-07T12:00:00", amount=2),
        sale(3, "2024-03-08T12:00:00", product=9),
    ]
    assert answer(queries.product_daily_trend, transactions) == [
        (1, make_march_date(1), 1, 1, 1, None),
        (1, make_march_date(7), 2, 3, 3, None),
        (1, make_march_date(8), 0, 2, 3, -1),
        (2, make_march_date(1), 0, 0, 0, None),
        (2, make_march_date(7), 0, 0, 0, None),
        (2, make_march_date(8), 0, 0, 0, 0),
    ]


def test_revenue_concentration_excludes_negative_revenue_and_unknown_vendors(answer):
    transactions = [
        sale(1, vendor=1, product=2),
        sale(2, vendor=1, product=1),
        sale(3, vendor=2, product=1, amount=5),
        sale(4, vendor=2, product=2, amount=-1),
        sale(5, vendor=9, product=1),
    ]
    assert answer(queries.revenue_concentration, transactions) == [
        (1, 1, 2.5, 2, 7.5, 0.75),
        (1, 2, 2.5, 3, 10, 1.0),
        (2, 1, 5, 1, 5, 0.5),
    ]
