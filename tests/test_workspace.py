"""Tests for the lifecycle of intermediate tables in shared storage."""

from gapwright.storage.location import Location
from gapwright.storage.workspace import (
    release_materialized,
    materialize,
    materialize_with_cleanup,
)
from tests.comparing import assert_rows


def test_cleanup_releases_only_intermediates_created_in_its_scope(spark):
    input_df, files = materialize(spark.range(3)), []

    def build_result():
        release_materialized(materialize(input_df))
        doubled_df = materialize_with_cleanup(
            lambda: input_df.selectExpr("2 * id AS id")
        )
        files.extend(doubled_df.inputFiles())
        return doubled_df.union(input_df)

    assert_rows(
        materialize_with_cleanup(build_result), [(0,), (2,), (4,), (0,), (1,), (2,)]
    )
    assert files and not any(Location(spark, file).exists() for file in files)
    assert input_df.count() == 3
