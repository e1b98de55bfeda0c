"""Tests for ranks, quantiles, outliers and histograms against directly computed results."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwright.operators.correlation import pairwise_correlations
from gapwright.operators.distribution import Distribution
from gapwright.operators.histogram import histograms
from gapwright.operators.outliers import remove_outliers_iteratively
from gapwright.operators.profile import NumberProfile
from gapwright.operators.quantiles import exact_quantiles
from gapwright.operators.ranking import RankSpec, top_n_cutoffs, with_ranks
from gapwright.session import session_settings
from gapwright.settings import ROWS_PER_TASK
from tests.comparing import assert_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Build skewed data with about half the rows in one group and a third sharing one value."""
    rng = random.Random(5)
    rows = [
        (
            i,
            rng.choice(["big", "big", None, f"small{i % 150}"]),
            rng.choice([2.0, round(rng.paretovariate(1.5), 2), rng.gauss(0, 3)]),
        )
        for i in range(1500)
    ]
    groups = defaultdict(list)
    for _, group, value in rows:
        groups[group].append(value)
    return spark.createDataFrame(rows, "no int, g string, x double"), rows, groups


@pytest.mark.parametrize("average_ties", [False, True])
def test_ranks_are_descending_globally_and_per_group(
    skewed, any_task_size, average_ties
):
    df, rows, groups = skewed
    all_values = np.array([value for *_, value in rows])

    def rank(value, values):
        min_rank = 1 + int(np.sum(np.array(values) > value))
        return (
            min_rank + (int(np.sum(np.array(values) == value)) - 1) / 2
            if average_ties
            else min_rank
        )

    ranked_df = with_ranks(
        df, {"overall": RankSpec("x"), "own": RankSpec("x", ["g"])}, average_ties
    )
    assert_rows(
        ranked_df,
        [(i, g, x, rank(x, all_values), rank(x, groups[g])) for i, g, x in rows],
    )


def test_only_finite_values_are_ranked_and_signed_zeros_tie(spark, without_broadcasts):
    expected_ranks = [
        (3.0, 1),
        (0.0, 2),
        (-0.0, 2),
        (-1.0, 4),
        (None, None),
        (math.nan, None),
    ]
    df = spark.createDataFrame([(x,) for x, _ in expected_ranks], "x double")
    ranked_df = with_ranks(df, {"first": RankSpec("x"), "second": RankSpec("x")})
    assert_rows(ranked_df, [(x, rank, rank) for x, rank in expected_ranks])


def max_partition_size(df, column: str) -> int:
    partition_counts = (
        df.groupBy(F.spark_partition_id()).agg(F.count(column).alias("n")).collect()
    )
    return max(row.n for row in partition_counts)


@pytest.mark.parametrize("is_large", [False, True])
def test_ranking_spreads_skewed_value_across_partitions(spark, request, is_large):
    if is_large:
        request.getfixturevalue("without_broadcasts")
    df = spark.range(0, 30_000, 1, 32).withColumn(
        "x", F.expr("if(id % 3 = 0, 15000, id)")
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        assert (
            max_partition_size(with_ranks(df, {"rank": RankSpec("x")}), "rank")
            < 30_000 / 8
        )


def test_high_cardinality_group_is_sorted_across_partitions(spark, without_broadcasts):
    with session_settings(spark, {**MANY_PARTITIONS_CONF, ROWS_PER_TASK.name: "500"}):
        distribution = Distribution(spark.range(30_000), "id")
        assert not distribution.is_narrow
        assert max_partition_size(distribution.cumulative(), "n_below") < 30_000 / 8
        assert (
            distribution.cumulative()
            .filter("n_below != value OR n_total != 30000")
            .isEmpty()
        )


@pytest.mark.parametrize("size", [1, 3, 400])
def test_top_n_cutoffs_include_all_ties(skewed, size):
    df, _, groups = skewed
    expected = [
        (g, sorted(values, reverse=True)[:size][-1]) for g, values in groups.items()
    ]
    assert_rows(top_n_cutoffs(df, "x", ["g"], size), expected)


@pytest.mark.parametrize(
    ("interpolate", "method"), [(True, "linear"), (False, "inverted_cdf")]
)
def test_exact_quantiles_match_numpy(spark, skewed, any_task_size, interpolate, method):
    df, _, groups = skewed
    ignored = [(0, "big", value) for value in (None, math.nan, math.inf)] + [
        (0, "void", None)
    ]
    df = df.union(spark.createDataFrame(ignored, df.schema))
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "greatest": 1.0}
    expected = [
        (
            g,
            len(values),
            *np.quantile(values, list(probabilities.values()), method=method).tolist(),
        )
        for g, values in groups.items()
    ]
    assert_rows(exact_quantiles(df, "x", ["g"], probabilities, interpolate), expected)


def test_quantiles_of_empty_input_are_null(spark):
    assert_rows(exact_quantiles(spark.range(0), "id"), [(0, None, None, None)])


@pytest.mark.parametrize("rows_per_task", ["1000", "5"])
def test_outlier_removal_is_consistent_across_task_sizes(spark, rows_per_task):
    groups = {
        "tail": [*[1.0, 2.0, 3.0] * 3, 4.0, 6.0, 9.0, 30.0, 80.0, -50.0],
        None: [5.0] * 6 + [6.0],
        "one": [2.0],
    }

    def remove_outliers(values, n_passes=0):
        q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
        inliers = [
            x for x in values if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)
        ]
        if len(inliers) < len(values):
            return remove_outliers(inliers, n_passes + 1)
        return (
            n_passes,
            len(inliers),
            min(inliers),
            max(inliers),
            float(np.mean(inliers)),
        )

    assert remove_outliers(groups["tail"])[0] > 1
    df = spark.createDataFrame(
        [(g, x) for g in groups for x in groups[g]], "g string, x double"
    )
    with session_settings(spark, {ROWS_PER_TASK.name: rows_per_task}):
        summary_df = remove_outliers_iteratively(df, "x", ["g"])
    assert_rows(
        summary_df,
        [(g, len(values), *remove_outliers(values)) for g, values in groups.items()],
    )


def test_histograms_of_varying_constant_and_empty_columns(spark):
    rows = [(0, 7.0, None), (1, 7.0, math.nan), (8, None, math.inf)]
    df = spark.createDataFrame(rows, "spread int, constant double, void double")
    assert_rows(
        histograms(df, df.columns, 4),
        [
            ("spread", 0, 0.0, 2.0, 2),
            ("spread", 1, 2.0, 4.0, 0),
            ("spread", 2, 4.0, 6.0, 0),
            ("spread", 3, 6.0, 8.0, 1),
            ("constant", 0, 7.0, 7.0, 2),
        ],
    )


def test_box_plot_whiskers_never_fall_inside_iqr(spark):
    df = spark.createDataFrame(
        [(x, None) for x in (1.0, 1.0, 1.0, 101.0)], "x double, void double"
    )
    assert_rows(
        NumberProfile(df, df.columns).box_plots(),
        [("x", 4, 1.0, 1.0, 26.0, 1.0, 26.0, 0, 1), ("void", 0, *[None] * 5, 0, 0)],
    )


def test_summary_of_large_offset_constant_single_value_and_empty_columns(spark):
    rows = [
        (1e12 + 1, 0.1, 5, None),
        (1e12 + 2, 0.1, None, math.nan),
        (1e12 + 3, 0.1, None, None),
    ]
    df = spark.createDataFrame(
        rows, "huge double, constant double, lone int, void double"
    )
    summary_df = NumberProfile(df, df.columns).summary()
    assert_rows(
        summary_df.select("column_name", "n_values", "n_distinct", "mean", "stddev"),
        [
            ("huge", 3, 3, 1e12 + 2, 1.0),
            ("constant", 3, 1, 0.1, 0.0),
            ("lone", 1, 1, 5.0, None),
            ("void", 0, 0, None, None),
        ],
        tolerance=0,
    )


def test_correlation_uses_only_pairwise_complete_rows(spark):
    rows = [
        (1e9 + 1, -2, 0.1, None),
        (1e9 + 2, -4, 0.1, math.nan),
        (1e9 + 4, -8, 0.1, 3.0),
        (math.inf, None, 7.0, 4.0),
    ]
    df = spark.createDataFrame(rows, "a double, b int, c double, d double")
    assert_rows(
        pairwise_correlations(df, df.columns),
        [
            ("a", "b", 3, -1.0),
            ("a", "c", 3, None),
            ("a", "d", 1, None),
            ("b", "c", 3, None),
            ("b", "d", 1, None),
            ("c", "d", 2, 1.0),
        ],
    )
