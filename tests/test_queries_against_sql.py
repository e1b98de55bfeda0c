"""Check every report, job and stream that has reference SQL against DuckDB's result."""

import pytest

from gapwright.registry import all_queries, sql_for
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_for(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir), QUERIES_WITH_SQL[name], data_dir
    )
