"""Check that each query with a DuckDB reference statement returns exactly the same result as that statement."""

from importlib import import_module

import pytest

from tallyhouse.cli import QUERY_PACKAGES
from tests.support import assert_matches_sql, running_ahead, pair_queries_with_sql

QUERIES_WITH_SQL = {
    name: query_and_sql
    for package in QUERY_PACKAGES
    if package != "learning"
    for name, query_and_sql in pair_queries_with_sql(
        import_module(f"tallyhouse.{package}.queries"),
        import_module(f"tallyhouse.{package}.queries_sql"),
    ).items()
}


@pytest.fixture(scope="module")
def comparison(request, spark, folders):
    def compare(name, tables):
        query, reference_sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(
            query(spark, folders[tables]), folders[tables], reference_sql
        )

    with running_ahead(request, compare) as get_result:
        yield get_result


@pytest.mark.parametrize("tables", ["usual", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparison, name, tables):
    comparison(name=name, tables=tables)
