"""Tests for cluster-scale behaviour: large-data strategies, physical plans and task retries."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gapwright.jobs.cleaning import AWARDS_JOB
from gapwright.operators.lookup import Lookup
from gapwright.operators.quantiles import exact_quantiles
from gapwright.registry import all_queries
from gapwright.sources.catalog import AWARD_RANKINGS, EXPENDITURE, LANDED_FILES
from gapwright.sources.datasets import load
from gapwright.sources.deliveries import (
    RECORDS_PER_CHUNK,
    split_into_balanced_chunks,
    parse_chunks,
)
from tests.comparing import assert_matches_sql, assert_rows, get_physical_plan
from tests.made_up import write_dataset

QUERIES = all_queries()

# Queries whose execution strategy depends on the size of a lookup, group or file.
SIZE_DEPENDENT_QUERIES = (
    "attainment_box_stats",
    "attainment_gap_patterns",
    "attainment_vs_score",
    "award_rankings_with_country",
    "consensus_ranking",
    "country_alias_closure",
    "country_name_match_report",
    "country_research_trends",
    "country_scorecard",
    "csv_file_validation",
    "csv_type_inference",
    "expenditure_balance_repair",
    "expenditure_csv_load",
    "expenditure_keyed_patch",
    "expenditure_vs_score",
    "fill_from_school_history",
    "fill_mean_by_series",
    "fill_median_by_country",
    "fill_mode_by_country",
    "impact_edition_drift",
    "impact_resend_changes",
    "indicator_quartiles_exact",
    "ranking_agreement",
    "ranking_top_overlap",
    "score_outlier_rows",
    "score_ranks",
)


@pytest.mark.parametrize(
    "name",
    [
        "attainment_interpolate_gaps",
        "complete_cases",
        "expenditure_chained_imputation",
        "expenditure_trends",
        "fill_mean_by_series",
        "fill_median_by_country",
        "linear_repair_by_country",
        "score_outlier_rows",
        "single_gap_rows",
        "slipped_decimal_cells",
    ],
)
def test_repair_and_ranking_queries_do_not_shuffle(spark, awkward_dir, name):
    assert not re.search(
        r"\bExchange\b", get_physical_plan(QUERIES[name](spark, awkward_dir))
    )


def test_national_ranks_use_one_shuffle_and_no_lookup(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["score_ranks"](spark, awkward_dir))
    node_counts = Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))
    assert (
        node_counts["Exchange"],
        node_counts["Window"],
        node_counts["BroadcastHashJoin"],
    ) == (1, 1, 2)


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter"),
    [
        ("broad_impact_fences_approx", "broad_impact:int", "IsNotNull(broad_impact)"),
        (
            "country_score_quartiles_approx",
            "country:string,score:double",
            "LessThan(score",
        ),
        (
            "attainment_pattern_clusters",
            "record_id:bigint,y1985:double,y1990",
            "GreaterThan(y2010",
        ),
        (
            "rows_missing_required",
            "record_id:bigint,world_rank",
            "IsNull(university_name)",
        ),
    ],
)
def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, awkward_dir, name, columns, pushed_filter
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert f"ReadSchema: struct<{columns}" in plan and "received_at" not in plan
    assert pushed_filter in re.search(r"PushedFilters: .*", plan)[0]


def test_only_large_files_are_repartitioned(spark, tmp_path):
    n_chunks = 60
    records = (
        f"Country {i},a,b,{i},,,,," for i in range(1, n_chunks * RECORDS_PER_CHUNK)
    )
    contents = [
        "\n".join([EXPENDITURE.header, *records]),
        *[EXPENDITURE.header, None] * 10,
    ]
    write_dataset(
        tmp_path, LANDED_FILES, [{"content": content} for content in contents]
    )
    chunks_df = split_into_balanced_chunks(load(spark, str(tmp_path), LANDED_FILES))

    chunk_assignments = chunks_df.select(
        "file_id", F.spark_partition_id().alias("task")
    ).collect()
    chunks_per_partition = Counter(
        chunk.task for chunk in chunk_assignments if chunk.file_id == 1
    )
    assert (
        chunks_per_partition.total() == n_chunks
        and max(chunks_per_partition.values()) < n_chunks / 3
    )
    assert [chunk.task for chunk in chunk_assignments if chunk.file_id > 1] == [0] * 20
    correctly_numbered_df = parse_chunks(chunks_df, EXPENDITURE).filter(
        "record_no = y1995"
    )
    assert correctly_numbered_df.count() == n_chunks * RECORDS_PER_CHUNK - 1


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a lost task, made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def test_task_retry_does_not_double_count_rows(spark):
    numbers_df = fail_first_task_attempt(spark.range(0, 101, 1, 3))
    assert Lookup(numbers_df, ["id"], n_rows=F.count("*")).measured["n_rows"] == 101
    assert_rows(exact_quantiles(numbers_df, "id"), [(101, 25.0, 50.0, 75.0)])


def test_task_retry_does_not_publish_duplicates(spark, awkward_dir, tmp_path):
    rankings_df = load(spark, awkward_dir, AWARD_RANKINGS)
    published = AWARDS_JOB.publish(fail_first_task_attempt(rankings_df), str(tmp_path))
    assert_matches_sql(published.rows, QUERIES["award_clean_job"], awkward_dir)
