"""Tests for imputation, patching and the underlying many-to-one lookup join."""

import math

import pytest
from pyspark.sql import functions as F

from gapwright.errors import DuplicateKeyError
from gapwright.operators.fill import (
    fill_with_constants,
    fill_with_group_median,
    fill_with_group_mode,
    fill_with_mean,
    fill_with_mode,
)
from gapwright.operators.lookup import Lookup
from gapwright.operators.patch import apply_repairs, resolve_source_conflicts
from gapwright.operators.reshape import union_tables
from gapwright.session import session_settings
from tests.comparing import assert_rows


def make_single_column_df(spark, values, data_type):
    return spark.createDataFrame([(value,) for value in values], f"x {data_type}")


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_returns_each_row_once_with_matching_value(
    spark, request, is_large, match_nulls
):
    if is_large:
        request.getfixturevalue("without_broadcasts")
    entries = {"hot": 1, "cold": 2, "unused": 3, None: 4}
    keys = ["hot"] * 3000 + [None] * 2000 + ["cold", "cold", "absent"]
    lookup_df = spark.createDataFrame(list(entries.items()), "x string, value int")
    joined = Lookup(lookup_df, ["x"], match_nulls).attach(
        make_single_column_df(spark, keys, "string")
    )
    assert_rows(
        joined,
        [(key, entries.get(key) if key or match_nulls else None) for key in keys],
    )


def test_large_lookup_does_not_shuffle_hot_key(spark, without_broadcasts):
    df = spark.range(0, 30_000, 1, 16).select(
        F.expr("if(id % 3 = 0, 0, id)").alias("id")
    )
    lookup = Lookup(spark.range(30_000).withColumn("value", F.col("id") + 1), ["id"])
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        by_partition = lookup.attach(df).groupBy(F.spark_partition_id())
        sizes = [
            row.n for row in by_partition.agg(F.count("value").alias("n")).collect()
        ]
    assert sum(sizes) == 30_000 and max(sizes) < 30_000 / 8


@pytest.mark.parametrize(
    ("data_type", "constant", "error"),
    [
        ("int", None, ValueError),
        ("double", math.nan, ValueError),
        ("int", "7", TypeError),
        ("int", True, TypeError),
        ("string", 7, TypeError),
    ],
)
def test_fill_rejects_invalid_constant(spark, data_type, constant, error):
    with pytest.raises(error):
        fill_with_constants(
            make_single_column_df(spark, [None], data_type), {"x": constant}
        )


def test_fractional_fill_value_widens_integer_column(spark):
    df = make_single_column_df(spark, [1, 2, None], "int")
    assert_rows(fill_with_constants(df, {"x": 2.7}), [(1.0, 0), (2.0, 0), (2.7, 1)])
    assert_rows(fill_with_mean(df, "x"), [(1.0, 0), (2.0, 0), (1.5, 1)])


def test_mean_fill_skips_column_without_finite_values(spark):
    values = [None, math.nan, math.inf]
    assert_rows(
        fill_with_mean(make_single_column_df(spark, values, "double"), "x"),
        [(x, 0) for x in values],
    )


def test_chained_fills_accumulate_fill_count(spark):
    df = spark.createDataFrame([(None, None)], "a string, b double")
    filled = fill_with_constants(fill_with_constants(df, {"a": "?"}), {"b": 0})
    assert_rows(filled, [("?", 0.0, 2)])


@pytest.mark.parametrize(
    ("values", "if_null_leads", "fill"),
    [
        (["b", "a", None, None], None, "a"),
        (["b", "a", None, None], "?", "?"),
        (["b", "b", "a", None, None], "?", "b"),
        (["", "", "a", None], None, ""),
        ([None], None, None),
        ([None], "?", "?"),
    ],
)
def test_mode_fill_breaks_ties_by_smallest_value(spark, values, if_null_leads, fill):
    filled = fill_with_mode(
        make_single_column_df(spark, values, "string"), "x", if_null_leads
    )
    assert_rows(filled.select("x"), [(fill if x is None else x,) for x in values])


def test_group_fills_use_last_fallback_when_all_values_are_missing(spark):
    df = spark.createDataFrame([("g", " ", None)], "g string, text string, number int")
    assert_rows(
        fill_with_group_mode(df, "text", "g", "?"), [("g", "?", None, "constant")]
    )
    assert_rows(fill_with_group_median(df, "number", "g"), [("g", " ", None, "none")])


def test_apply_repairs_fills_only_missing_values_on_full_key_match(spark):
    schema = "country string, kind string, y double"
    rows = [
        ("Ara", "a", None),
        ("Ara", "b", None),
        ("Ara", "c", 1.0),
        (None, "a", math.nan),
    ]
    repairs = [("Ara", "a", 5.0), ("Ara", "c", 6.0), (None, "a", 7.0)]
    df = spark.createDataFrame(rows, schema)
    repairs = spark.createDataFrame(repairs, schema)
    assert_rows(
        apply_repairs(df, repairs, ["country", "kind"]),
        [("Ara", "a", 5.0, 1), *((*unchanged, 0) for unchanged in rows[1:])],
    )
    with pytest.raises(DuplicateKeyError, match="Ara"):
        apply_repairs(df, repairs.drop("kind"), ["country"])


def test_conflicting_source_falls_back_to_next_priority(spark):
    conflicting = [(1, "best", 1.0), (1, "best", 2.0), (1, "next", 3.0)]
    consistent = [(2, "best", 4.0), (2, "best", 4.0), (2, "next", 5.0)]
    df = spark.createDataFrame(
        [*conflicting, *consistent, (3, "other", 6.0)], ["cell", "by", "x"]
    )
    resolved, conflicts = resolve_source_conflicts(
        df, ["cell"], "x", "by", ["best", "next"]
    )
    assert_rows(resolved, [(1, 3.0), (2, 4.0)])
    assert_rows(conflicts, [(1, "best", 1.0, 2.0)])


def test_union_matches_columns_by_name_and_widens_types(spark):
    observed = spark.createDataFrame([("a", 1), ("a", 1)], "key string, x int")
    predicted = spark.createDataFrame([(2.5, "b")], "x double, key string")
    assert_rows(
        union_tables([observed, predicted]), [("a", 1.0), ("a", 1.0), ("b", 2.5)]
    )
