import os
import shutil
import sqlite3
from contextlib import closing
from decimal import Decimal
from functools import partial

import pytest

from stallbook.plans.load import load
from stallbook.plans.steps import run_concurrently
from stallbook.plans.warehouse import Warehouse
from stallbook.session import changed_settings, open_session
from tests import market, odd_tables
from tests.support import log, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = open_session(
        local_cores=8,
        overrides={
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[8, 2]",
            # Tests run thousands of jobs that are too short to benefit from the optimizing JIT.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing so that small inputs span several tasks, like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with changed_settings(spark, overrides):
        yield


def _data_dir_for_scale(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir():
    return _data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def on_all_inputs(spark, small_dir, odd_dir, empty_dir):
    """Run a check concurrently on the realistic, edge-case and empty datasets."""

    def run_check(check, *extra_dirs):
        data_dirs = (small_dir, odd_dir, empty_dir, *extra_dirs)
        run_concurrently(spark, *(partial(check, data_dir) for data_dir in data_dirs))

    return run_check


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables and return sorted rows; `market` supplies default catalogs."""

    def run_query(query, pos_transactions=(), **tables):
        catalogs = {"pos_vendors": market.VENDORS, "pos_products": market.PRODUCTS}
        tables = {"pos_transactions": pos_transactions, **catalogs, **tables}
        return rows(query(spark, odd_tables.write(tmp_path, tables)))

    return run_query


@pytest.fixture(params=["small_dir", "medium_dir"])
def real_dir(request):
    """Return a realistic dataset directory, parametrized over two scale factors."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def first_load(spark, tmp_path_factory):
    """Return the path of a warehouse loaded with `market.FIRST_BATCH`. Tests must not modify it."""
    location = str(tmp_path_factory.mktemp("first-load"))
    load(
        Warehouse(spark, location),
        log(spark, *market.FIRST_BATCH),
        *market.first_catalogs(spark),
    )
    return location


@pytest.fixture
def warehouse(spark, first_load, tmp_path):
    """Return a per-test copy of the `first_load` warehouse that is safe to modify."""
    return Warehouse(spark, str(shutil.copytree(first_load, tmp_path / "warehouse")))


@pytest.fixture
def sqlite_file(spark, tmp_path):
    """Create a SQLite source database from `market.FIRST_BATCH`, storing money as floats."""
    vendors, products = map(rows, market.first_catalogs(spark))
    tables = {
        "vendors (vendor_id INTEGER PRIMARY KEY, vendor_name)": vendors,
        "products (product_id INTEGER PRIMARY KEY, product_name, price)": products,
        "transactions (transaction_id INTEGER PRIMARY KEY, timestamp, vendor_id, product_id,"
        " quantity, amount)": market.FIRST_BATCH,
    }
    sqlite3.register_adapter(Decimal, float)
    with closing(sqlite3.connect(tmp_path / "sales.db")) as conn, conn:
        for definition, records in tables.items():
            conn.execute(f"CREATE TABLE {definition}")
            placeholders = ", ".join("?" * len(records[0]))
            conn.executemany(
                f"INSERT INTO {definition.split()[0]} VALUES ({placeholders})", records
            )
    return tmp_path / "sales.db"
