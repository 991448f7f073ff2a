"""Tests that each query with an SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallbook.definitions import get_sql_definition
from stallbook.registry import discover_queries
from tests.support import assert_matches_sql, assert_scalable_plan

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_definition(query)
}


def compare(spark, query, folder):
    result = query(spark, folder)
    assert_matches_sql(result, folder, get_sql_definition(query))
    assert_scalable_plan(result)


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir, empty_dir):
    """Check the selected queries on all datasets concurrently, as each mostly waits on Spark."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    data_dirs = (small_dir, odd_dir, empty_dir)
    pool = ThreadPoolExecutor(6)
    yield {
        query: [pool.submit(compare, spark, query, data_dir) for data_dir in data_dirs]
        for query in (test.callspec.params["query"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, query):
    for future in comparisons[query]:
        future.result()
