"""Small input tables that cover edge cases.

All data here, including the corrupted text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from stallbook import schemas
from stallbook.sources.staging_csv import HEADER
from tests.support import arrow_table, money, sale

SCHEMAS = {
    "pos_transactions": schemas.TRANSACTIONS,
    "pos_vendors": schemas.VENDORS,
    "pos_products": schemas.PRODUCTS,
    "transaction_feed": schemas.FEED,
    "vendor_snapshots": schemas.VENDOR_SNAPSHOTS,
    "product_snapshots": schemas.PRODUCT_SNAPSHOTS,
    "staging_lines": schemas.STAGING_LINES,
    "till_lines": schemas.TILL_LINES,
    "dashboard_filters": schemas.SAVED_FILTERS,
    "stored_fact_sales": schemas.LEGACY_FACTS,
    "stored_dim_time": schemas.LEGACY_TIMES,
    "stored_dim_vendor": schemas.VENDORS,
    "stored_dim_product": schemas.PRODUCTS,
}

HUGE_ID = 2**62
MAX_AMOUNT = "9999999999999999.99"

EDGE_CASE_TIMES = [
    "0001-01-01T12:00:00",
    "1582-10-10T08:00:00.5",
    "1969-12-31T23:59:59.999999",
    "2023-12-31T23:59:59",
    "2024-01-01T00:00:01.000",
    "2024-02-29T23:59:59.999999",
    "2024-03-10T01:59:59",
    "2024-03-10T02:30:00",
    "2024-03-10T02:30:00.000000",
    "2024-03-10T03:30:00",
    "2024-03-10T04:30:00.000001",
    "9999-12-31T23:59:59.999999",
]
INVALID_TIMES = [
    None,
    "",
    " ",
    "2024",
    "2024-03-01",
    "2024-03-01 12:00:00",
    "2024-03-01t12:00:00",
    "2024-03-01T12:00:00Z",
    "2024-03-01T12:00:00+02:00",
    "2024-03-01T12:00:00.",
    "2024-03-01T12:00:00.1234567",
    "2024-03-01T12:00:00\n",
    " 2024-03-01T12:00:00 ",
    "２０２４-03-01T12:00:00",
    "0000-01-01T00:00:00",
    "1900-02-29T00:00:00",
    "2024-02-30T00:00:00",
    "2024-03-01T24:00:00",
    "2024-03-01T23:59:60",
    'a,"b",c',
    '"',
    '""',
    '"quoted"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "two\rlines",
    "\r",
    "\n",
    "\ttabs\t",
    "#comment",
    "null",
    "nul\x00byte",
    "﻿mark",
    "未設定 🎡",
    "x" * 5000,
]

VENDOR_NAMES = {
    -1: "north",
    1: "North",
    2: "South",
    3: "South",
    4: None,
    5: "",
    6: "Murrowick's Wagon",
    7: " North ",
    8: "Café",
    9: "Café",
    10: "～",
    11: "🎡",
    HUGE_ID: "Idle",
}
PRODUCTS = [
    (1, "Tea", money("2.50")),
    (2, "Pie", money("4.00")),
    (3, "Pie", money("4.01")),
    (4, None, None),
    (10, "", money("0")),
    (24, "Gold", money(MAX_AMOUNT)),
    (25, "Soup", money("5.00")),
    (HUGE_ID, "Unsold", money("1.00")),
]
FILTERS = [
    (1, None, None, None, None, None),
    (2, date(2024, 3, 10), date(2024, 1, 1), None, [], []),
    (3, date(2024, 3, 3), None, None, ["South", "South", None], None),
    (4, None, date(2024, 3, 3), date(2024, 3, 10), None, ["Pie", "Tea"]),
    (
        5,
        date(2024, 3, 3),
        date(2024, 3, 4),
        date(2020, 1, 1),
        ["North", ""],
        ["Pie", ""],
    ),
    (6, None, None, None, ["Nobody"], None),
    (7, None, None, None, [None], []),
    (8, date.min, date.max, None, ["North"], ["Nothing"]),
    (9, date(2023, 3, 4), date(2024, 3, 3), None, None, None),
    (10, date(2023, 3, 3), date(2023, 3, 11), None, None, None),
    (11, date(1582, 10, 9), date(1582, 10, 11), None, None, None),
    (12, None, None, None, ["Café"], None),
]

VALID_STAGED_TIME = "2024-03-03T10:00:00"
MALFORMED_LINES = [
    "",
    "\r",
    "\r\r",
    HEADER,
    HEADER + "\r",
    HEADER.upper(),
    f"900,{VALID_STAGED_TIME},,,,",
    f"-0,{VALID_STAGED_TIME},-1,007,-0,-0.0\r",
    f"00000000000000000000901,{VALID_STAGED_TIME},1,1,1,{MAX_AMOUNT}",
    f"902,{VALID_STAGED_TIME},1,1,1,10000000000000000",
    f"903,{VALID_STAGED_TIME},9223372036854775808,1,1,1",
    f"904,{VALID_STAGED_TIME},-9223372036854775808,1,1,1",
    f"9223372036854775808,{VALID_STAGED_TIME},1,1,1,1",
    f",{VALID_STAGED_TIME},1,1,1,1",
    f"+905,{VALID_STAGED_TIME},1,1,1,1",
    f"906,{VALID_STAGED_TIME},1,1,1,1.",
    f"907,{VALID_STAGED_TIME},1,1,1,1.234",
    f"908,{VALID_STAGED_TIME},1,1,1.0,1",
    f"909,{VALID_STAGED_TIME},1,1,1,1,",
    f"910,{VALID_STAGED_TIME},1,1,1",
    f"911,{VALID_STAGED_TIME},1,1,1,1\r\r",
    f'912,"{VALID_STAGED_TIME}",1,1,1,1',
    f"913,{VALID_STAGED_TIME},1,1,1,1\r914,{VALID_STAGED_TIME},1,1,1,1",
    f"915,{VALID_STAGED_TIME},٣,1,1,1",
    "916,,1,1,1,1",
    "917,2024-02-30T10:00:00,1,1,1,1",
]


def _random_sale(rng, transaction_id):
    day = rng.choice(
        [date(2024, 1, 28), date(2024, 3, 3), date(2024, 3, 4), date(2024, 3, 10)]
    )
    time_of_day = (
        f"{rng.choice([0, 9, 10, 23]):02d}:{rng.choice(['00:00', '00:02', '59:59'])}"
    )
    quantity = rng.choice([1, 1, 1, 2, 3, 0, -1, 40, None])
    return sale(
        transaction_id,
        f"{day}T{time_of_day}{rng.choice(['', '', '.000', '.000001'])}",
        rng.choice([7, 7, 7, 7, -1, 1, 2, 3, 4, 5, 6, 8, 9, 99, None]),
        rng.choice([1, 1, 1, 2, 3, 4, 10, 24, 25, 99, None]),
        quantity,
        rng.choice([2.5 * (quantity or 1)] * 4 + ["4.01", "7.75", "0", "250", None]),
    )


def _sales_log(rng):
    ids = iter(sorted(rng.sample(range(1, 520), 480)))
    rows = [
        _random_sale(rng, transaction_id)
        for transaction_id in (-HUGE_ID, -1, 0, HUGE_ID)
    ]
    rows += [
        sale(next(ids), text, vendor=2) for text in EDGE_CASE_TIMES + INVALID_TIMES
    ]
    rows += [sale(next(ids), vendor=6, product=24, amount=MAX_AMOUNT) for _ in range(2)]
    rows += [
        sale(next(ids), vendor=10, product=24, quantity=2**61, amount=f"-{MAX_AMOUNT}")
    ]
    rows += [sale(next(ids), "2024-03-17T00:00:00", vendor=11, amount=None)]
    return rows + [_random_sale(rng, transaction_id) for transaction_id in ids]


def _feed(rng, transactions):
    """Build feed rows whose delivery IDs decrease from one batch to the next.

    Batch 0 has only invalid timestamps, and batch 9 has only existing transaction IDs.
    """
    batches = {
        0: [
            sale(transaction_id, rng.choice(INVALID_TIMES))
            for transaction_id in (-3, 0, 500, 501, 501)
        ],
        2: [_random_sale(rng, rng.randrange(480, 560)) for _ in range(80)],
        5: [
            _random_sale(rng, rng.choice([555, rng.randrange(1, 640)]))
            for _ in range(90)
        ]
        + [
            sale(700 + i, text)
            for i, text in enumerate(EDGE_CASE_TIMES + INVALID_TIMES)
        ],
        9: rng.sample(transactions[4:], 20)
        + [sale(transactions[4][0], "2024-03-04T09:00:00")],
    }
    rows = []
    for batch_no, batch_rows in batches.items():
        for i, row in enumerate(batch_rows):
            received_at = datetime(2024, 3, 4, 9, 1) + timedelta(
                days=rng.choice([0, 0, 6])
            )
            rows.append((10_000 - 1000 * batch_no + i, batch_no, received_at, *row))
    return rows + rng.sample(rows, 30)


def _snapshots(rng, entries, update_entry, batch_numbers):
    rows = [
        (*(update_entry(entry) if rng.random() < 0.3 else entry), batch_no)
        for batch_no in batch_numbers
        for entry in entries
        if rng.random() < 0.8
    ]
    return rows + rng.sample(rows, 5)


def _staging_lines(rng, transactions):
    def to_csv_line(row):
        return ",".join("" if value is None else str(value) for value in row) + "\r"

    valid_rows = [row for row in transactions[4:300] if row[1] not in INVALID_TIMES]
    lines = [to_csv_line(row) for row in valid_rows if rng.random() < 0.9]
    files = {
        "a.csv": [HEADER, *lines[:100], *lines[90:100]],
        "b c=%.csv": lines[95:]
        + [to_csv_line(_random_sale(rng, row[0])) for row in valid_rows[50:60]],
        "damaged.csv": MALFORMED_LINES,
        "header_only.csv": [HEADER + "\r"],
    }
    file_lines = [(name, text) for name, texts in files.items() for text in texts]
    return [(3 * i - 10, name, text) for i, (name, text) in enumerate(file_lines)]


def _till_lines(rng):
    times = [None, datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 18, 9, 0, 0, 120000)]
    return [
        (
            rng.choice(times),
            rng.choice([1, 99, None]),
            rng.choice([1, 4, 10, 24, 99, None]),
            rng.choice([1, 1, 2, -1, 2**62, None]),
        )
        for _ in range(150)
    ]


def _legacy_star(rng, transactions):
    """Build a legacy star schema from the first 150 transactions.

    Surrogate keys start below 0, and keys are often null or duplicated.
    """

    def maybe_corrupt(key):
        return rng.choice([key] * 8 + [None, 3 * rng.randrange(150)])

    time_rows = [
        (maybe_corrupt(3 * i - 9), row[1]) for i, row in enumerate(transactions[:150])
    ]
    fact_rows = [
        (
            maybe_corrupt(3 * i - 9),
            maybe_corrupt(row[0]),
            maybe_corrupt(3 * (i % 150) - 9),
            *row[2:],
        )
        for i, row in enumerate(transactions[:150] + transactions[:30])
    ]
    return {
        "stored_fact_sales": fact_rows + rng.sample(fact_rows, 20),
        "stored_dim_time": time_rows + rng.sample(time_rows, 20),
        "stored_dim_vendor": [
            (1, "North"),
            (1, None),
            (1, None),
            (None, "Lost"),
            (77, "Gone"),
        ],
        "stored_dim_product": [*PRODUCTS[:3], (1, "Tea", None), (None, None, None)],
    }


def build_edge_case_tables():
    rng = random.Random(1)
    transactions = _sales_log(rng)
    vendors = list(VENDOR_NAMES.items())
    tables = {
        "pos_transactions": transactions,
        "pos_vendors": vendors,
        "pos_products": PRODUCTS,
        "transaction_feed": _feed(rng, transactions),
        "vendor_snapshots": _snapshots(
            rng,
            [*vendors, (50, "New")],
            lambda v: (v[0], rng.choice([None, "X"])),
            [0, 2, 5, 7],
        ),
        "product_snapshots": _snapshots(
            rng,
            [*PRODUCTS, (50, "New", None)],
            lambda p: (*p[:2], money("9")),
            [2, 3, 5, 9],
        ),
        "staging_lines": _staging_lines(rng, transactions),
        "till_lines": _till_lines(rng),
        "dashboard_filters": FILTERS,
        **_legacy_star(rng, transactions),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write(folder, tables):
    """Write all input tables to `folder` as Parquet; those missing from `tables` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
