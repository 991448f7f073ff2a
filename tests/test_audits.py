"""Test audit queries on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime

from stallbook.audits import queries
from stallbook.sources.staging_csv import HEADER
from tests.support import money, sale

RECEIVED = datetime(2024, 3, 1, 12, 1)


def staged(transaction_id, amount="2.5"):
    return f"{transaction_id},2024-03-01T12:00:00.000,1,1,1,{amount}\r"


def lines(**files):
    file_lines = [(name, text) for name, texts in files.items() for text in texts]
    return [(line_id, *line) for line_id, line in enumerate(file_lines)]


def deliveries(*batches):
    batch_rows = [
        (batch_no, row)
        for batch_no, batch in enumerate(batches, start=1)
        for row in batch
    ]
    return [
        (i, batch_no, RECEIVED, *row) for i, (batch_no, row) in enumerate(batch_rows)
    ]


def test_row_can_fail_multiple_quality_checks(answer):
    transactions = [
        sale(0, quantity=5, amount=0),
        sale(1, None, vendor=None, product=9),
        sale(
            2, "2024-02-30T00:00:00", vendor=9, product=None, quantity=None, amount=None
        ),
        sale(3, quantity=6, amount=-1),
        sale(4, "", quantity=0),
    ]
    assert answer(queries.source_quality_profile, transactions) == [
        ("amount_negative", 1, 0.2),
        ("amount_null", 1, 0.2),
        ("id_not_positive", 1, 0.2),
        ("product_null", 1, 0.2),
        ("product_unknown", 1, 0.2),
        ("quantity_null", 1, 0.2),
        ("quantity_out_of_range", 2, 0.4),
        ("time_invalid", 2, 0.4),
        ("time_null", 1, 0.2),
        ("vendor_null", 1, 0.2),
        ("vendor_unknown", 1, 0.2),
    ]


def test_sale_can_have_orphan_vendor_and_product_keys(answer):
    ten_am = datetime(2024, 3, 1, 10)
    noon = datetime(2024, 3, 1, 12)
    transactions = [
        sale(1, ten_am.isoformat(), vendor=9, amount=3),
        sale(2, vendor=9, product=None, amount=None),
        sale(3, "no time", vendor=8),
        sale(4),
    ]
    assert answer(queries.orphan_keys, transactions) == [
        ("product", None, 1, None, noon, noon),
        ("vendor", 9, 2, 3, ten_am, noon),
    ]


def test_catalog_drift_ignores_reverted_changes(answer):
    vendors = [
        (1, "A", 1),
        (1, "B", 2),
        (1, "A", 3),
        (2, "A", 1),
        (2, "a", 3),
        (2, "a", 3),
    ]
    vendors += [(3, None, 1), (3, None, 2), (4, None, 1), (4, None, 3)]
    products = [(1, "Tea", None, 1), (1, "Tea", money(2), 2)]
    assert answer(
        queries.catalog_drift, vendor_snapshots=vendors, product_snapshots=products
    ) == [
        ("product", 1, "changed", "Tea", "Tea", None, 2),
        ("vendor", 2, "changed", "A", "a", None, None),
        ("vendor", 3, "removed", None, None, None, None),
    ]


def test_staging_audit_detects_first_line_header_and_cross_file_duplicates(answer):
    staging_rows = lines(
        a=[f"{HEADER}\r", staged(1), staged(1), "\r"],
        b=["1,2024", HEADER, staged(1), staged(2)],
    )
    assert answer(queries.staging_file_audit, staging_lines=staging_rows) == [
        ("a", True, 4, 2, 1, 1, 0, 1),
        ("b", False, 4, 2, 0, 1, 1, 1),
    ]


def test_reconciliation_reports_first_finding_per_transaction(answer):
    staging_rows = lines(
        a=[staged(1), staged(2), staged(3), staged(5)], b=[staged(2), staged(3, "9.0")]
    )
    transactions = [*map(sale, (0, 1, 2, 3, 4, 6)), sale(5, "no time")]
    assert answer(
        queries.staging_reconciliation, transactions, staging_lines=staging_rows
    ) == [
        (2, "repeated", 2, 2.5, 2.5),
        (3, "differs", 2, 9, 2.5),
        (4, "not_staged", 0, None, 2.5),
        (5, "not_in_source", 1, 2.5, None),
    ]


def test_only_first_delivery_at_or_below_watermark_counts_as_missed(answer):
    feed_rows = deliveries(
        map(sale, (5, 0, 3)), map(sale, (4, 5, 6)), [sale(4, amount=9)]
    )
    assert answer(queries.extract_missed_sales, transaction_feed=feed_rows) == [
        (0, 1, RECEIVED, 2.5, 0),
        (4, 2, RECEIVED, 2.5, 5),
    ]


def test_id_gaps_and_islands_span_multiples_of_64(answer):
    transactions = list(map(sale, (-5, 61, 62, 66, 127, 128, 5_000_000_000)))
    feed_rows = deliveries(map(sale, (1, 63, 64, 64, 66, 200, 6_000_000_000)))
    assert answer(
        queries.transaction_id_gaps, transactions, transaction_feed=feed_rows
    ) == [
        (63, 65, 3, 2),
        (67, 126, 60, 0),
        (129, 4_999_999_999, 4_999_999_871, 1),
    ]


def test_sale_is_late_only_when_lag_exceeds_one_minute(answer):
    times = ["12:00:00", "11:59:59.999999", "12:01:05", "12:00:59"]
    valid_rows = [
        sale(transaction_id, f"2024-03-01T{time}")
        for transaction_id, time in enumerate(times)
    ]
    feed_rows = deliveries(
        [sale(3, None)], valid_rows, [sale(0, "2020-01-01T00:00:00")]
    )
    assert answer(queries.arrival_lag, transaction_feed=feed_rows) == [
        (date(2024, 3, 1), 4, 1, 1_000_000, 60_000_001, 60_000_001)
    ]


def test_price_mismatch_audit_includes_refunds_and_null_vendors(answer):
    transactions = [
        sale(1),
        sale(2, quantity=2, amount=5.25),
        sale(3, quantity=-1, amount=-3),
        sale(4, amount=None),
        sale(5, vendor=None, amount=2),
        sale(6, vendor=2),
        sale(7, product=9, amount=1),
    ]
    assert answer(queries.price_mismatch_audit, transactions) == [
        (None, 1, 1, 1, 0, 0.5),
        (1, 1, 3, 2, 0.25, 0.5),
    ]


def test_flags_duplicate_sales_exactly_two_seconds_apart_across_midnight(answer):
    transactions = [
        sale(2, "2024-03-01T23:59:59"),
        sale(1, "2024-03-02T00:00:01"),
        sale(3, "2024-03-02T00:00:03.000001"),
        *(sale(transaction_id, amount=None) for transaction_id in (5, 4)),
        *(sale(transaction_id, vendor=None) for transaction_id in (6, 7)),
        sale(8, quantity=2, amount=None),
    ]
    assert answer(queries.double_ring_suspects, transactions) == [
        (1, 2, 2_000_000, 1, 1, 2.5),
        (5, 4, 0, 1, 1, None),
    ]


def test_outlier_thresholds_are_strict_and_apply_when_iqr_is_zero(answer):
    amounts_by_product = {
        1: [4.99, 5, 5, 5, 5, 5, 5, 5.01],
        2: [-2, 4, 4, 5, 6, 6, 12, 12.01],
    }
    transactions = [
        sale(10 * product + i, product=product, amount=amount)
        for product, amounts in amounts_by_product.items()
        for i, amount in enumerate(amounts)
    ]
    assert answer(queries.ticket_outliers, transactions) == [
        (10, 1, money(4.99), 5, 5, "low"),
        (17, 1, money(5.01), 5, 5, "high"),
        (27, 2, money(12.01), 4, 6, "high"),
    ]
