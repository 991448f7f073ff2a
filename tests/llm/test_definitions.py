"""Tests that text queries with a SQL definition match the result of that SQL in DuckDB."""

import pytest

from stallbook.definitions import get_sql_definition
from stallbook.llm import queries
from tests.support import assert_matches_sql, assert_scalable_plan


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.quality_verdicts, queries.nearest_vectors],
)
def test_query_matches_sql_definition(spark, medium_dir, query):
    result = query(spark, medium_dir)
    assert_matches_sql(result, medium_dir, get_sql_definition(query))
    assert_scalable_plan(result)
