"""Two small batches of synthetic market data, where each row exercises one load rule."""

from stallbook import schemas
from stallbook.audits.integrity import count_key_violations
from tests.support import create_df, money, products, rows, sale, vendors

VENDORS = [(1, "North"), (2, "South"), (3, "South"), (4, "Idle")]
PRODUCTS = [(1, "Item 1", money("2.50")), (2, "Item 2", money("4.00"))]

FIRST_BATCH = [
    sale(1, "2024-03-01T00:00:00", 1, 1, 2, "5.00"),
    sale(
        2, "2024-03-01T00:00:00.000", 2, 2, 1, "4.00"
    ),  # Same timestamp in a different format
    sale(
        3, "2024-03-02T23:59:59.999000", 3, 2, 2, "8.00"
    ),  # Same vendor name as vendor 2
    sale(4, "2024-03-03T00:00:00", 1, 1, 1, "2.50"),
    sale(6, "2024-03-02T12:00:00", 9, 1, 4, "10.00"),  # Unknown vendor
    sale(7, "2024-03-02T13:00:00", 1, 2, 1, None),
    sale(8, None),
    sale(9, "garbage"),
]
SECOND_BATCH = [
    sale(1, "2024-03-01T00:00:00", 1, 1, 2, "99.00"),  # Correction to an existing sale
    sale(
        5, "2024-02-29T08:00:00", 2, 1, 2, "5.00"
    ),  # ID below the extract's high-water mark
    sale(
        10, "2024-03-01T00:00:00", 1, 2, 3, "12.00"
    ),  # Late-arriving sale at a known timestamp
]


def first_catalogs(spark):
    return create_df(spark, schemas.VENDORS, VENDORS), create_df(
        spark, schemas.PRODUCTS, PRODUCTS
    )


def second_catalogs(spark):
    """Return the updated vendor and product catalogs.

    Vendor 1 is renamed, vendor 4 removed, product 1 repriced and product 3 added.
    """
    return vendors(spark, "Renamed", "South", "South"), products(
        spark, "9.99", "4.00", "1.00"
    )


def collect_warehouse_rows(warehouse):
    """Return all rows of each warehouse table, keyed by table name."""
    return {name: rows(table.read()) for name, table in warehouse.tables().items()}


def integrity_violations(warehouse):
    """Return failed integrity checks, except unknown vendor and product IDs, which loads allow."""
    violations = rows(count_key_violations(warehouse.star()).where("violations > 0"))
    return [
        row
        for row in violations
        if row[1] not in ("vendor_id_unknown", "product_id_unknown")
    ]
