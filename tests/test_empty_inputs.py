"""Tests that every report, job and stream handles empty datasets."""

import pytest

from gapwright.registry import all_queries

# Queries that report per column, year or dataset still return those rows. All others return none.
FIXED_ROW_COUNTS = {
    "attainment_box_stats": 3,
    "attainment_summary": 27,
    "broad_impact_fences_approx": 1,
    "dataset_schemas_and_shapes": 94,
    "describe_impact_indicators": 9,
    "describe_mixed_columns": 14,
    "distinct_counts_approx": 1,
    "distinct_counts_exact": 12,
    "expenditure_repair_coverage": 6,
    "gap_count_distribution": 10,
    "impact_repair_backtest": 4,
    "indicator_correlations": 36,
    "investment_panel_regression": 4,
    "join_key_check": 5,
    "missing_profile_by_kind": 12,
    "null_profile_all_datasets": 94,
    "refresh_all_datasets": 7,
    "repeated_rows_all_datasets": 7,
}


@pytest.mark.parametrize("name", all_queries())
def test_empty_datasets_produce_zero_counts_and_null_metrics(spark, empty_dir, name):
    result = all_queries()[name](spark, empty_dir)
    rows = result.collect()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    for column, data_type in result.dtypes:
        if data_type in ("bigint", "double"):
            assert {row[column] for row in rows} <= {
                0 if data_type == "bigint" else None
            }
