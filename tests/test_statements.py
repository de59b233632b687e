"""Test that every query with a SQL equivalent matches it on typical, edge-case and empty dumps."""

import pytest

from starloom.cli import discover_queries
from starloom.statements import get_query_sql
from tests.comparing import assert_matches_statement

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, name, any_dump):
    assert_matches_statement(spark, QUERIES_WITH_SQL[name], any_dump)
