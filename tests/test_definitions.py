"""Test that each query with a SQL definition returns the same rows as that definition."""

import pytest

from shelfrank.plans import named_queries, sql
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in named_queries() if name in sql.names()]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_query_matches_sql_definition(spark, datasets, dataset, query):
    expected = run_sql(sql.load_definition(query), datasets[dataset])
    assert dataset == "empty" or expected.num_rows > 0
    assert_same_rows(
        named_queries()[query](spark, datasets[dataset]).toArrow(), expected
    )


@pytest.mark.parametrize(
    "query", [name for name in named_queries() if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_return_no_rows_for_empty_tables(result, query):
    assert result(query, "empty").empty
