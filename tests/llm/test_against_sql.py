"""Tests that corpus queries with a SQL equivalent match its results in DuckDB."""

import duckdb
import pytest

from gapwright.llm.queries import near_duplicate_components, quality_verdicts
from gapwright.registry import sql_for
from tests.comparing import assert_rows


@pytest.mark.parametrize("query", [quality_verdicts, near_duplicate_components])
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(sql_for(query))
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())
