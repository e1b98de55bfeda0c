"""Tests for loading, profiling and recipe-based cleaning of tables with no declared schema."""

import math

import pytest

from gapwright.errors import InvalidRecipeError
from gapwright.jobs.publishing import RunSummary
from gapwright.jobs.recipes import METHODS, Recipe, RecipeStep
from gapwright.operators.fill import fill_with_group_median, fill_with_group_mode
from gapwright.sources.datasets import load_with_inferred_schema
from tests.comparing import assert_rows

# Each method's TOML arguments and the value it should impute for the single NaN in ``series``.
FILL_CASES = {
    "constants": ("constants = { 2011 = -1 }", -1.0),
    "mean": ('column = "2011"', 43.0),
    "mode": ('column = "2011"', 100.0),
    "group_means": ('columns = ["2011"]\nby = ["school name"]', 5.0),
    "group_median": ('column = "2011"\nby = "school name"', 4.0),
    "group_mode": ('column = "2011"\nby = "school name"\nlast_resort = 0', 2.0),
    "history": ('column = "2011"\nentity = "school name"\nperiod = "2010"', 6.0),
    "regression": ('target = "2011"\nfeatures = ["2010"]', 6.0),
    "group_regressions": (
        'target = "2011"\nfeatures = ["2010"]\nby = "school name"\nmin_rows = 2',
        6.0,
    ),
    "matches": ('target = "2011"\nfeatures = ["2010"]', 4.0),
    "chained_regressions": ('columns = ["2010", "2011"]', 6.0),
}


@pytest.fixture(scope="module")
def series(spark):
    """Return a DataFrame where each non-missing 2011 value is twice the 2010 value."""
    ab_rows = [
        ("Ab", 1.0, 2.0),
        ("Ab", 2.0, 4.0),
        ("Ab", 3.0, math.nan),
        ("Ab", 4.5, 9.0),
    ]
    rows = [*ab_rows, ("Cod", 50.0, 100.0), (None, 50.0, 100.0)]
    return spark.createDataFrame(
        rows, "`school name` string, `2010` double, `2011` double"
    )


def test_every_method_is_tested():
    assert {*FILL_CASES, "forests"} == set(METHODS)


@pytest.mark.parametrize("method", FILL_CASES)
def test_method_imputes_only_the_missing_value(series, method):
    arguments, fill_value = FILL_CASES[method]
    recipe = Recipe.from_toml(f'[[repairs]]\nmethod = "{method}"\n{arguments}')
    expected = [
        (
            (*other_values, fill_value, 1)
            if math.isnan(target)
            else (*other_values, target, 0)
        )
        for *other_values, target in series.collect()
    ]
    assert_rows(recipe.clean(series).rows, expected)


@pytest.mark.parametrize("by", ["mode", "value", "n_filled"])
def test_input_columns_do_not_collide_with_internal_columns(spark, by):
    rows = [("a", 1.0), ("a", None), ("b", 7.0)]
    df = spark.createDataFrame(rows, f"{by} string, n_rows double")
    expected = [("a", 1.0), ("a", 1.0), ("b", 7.0)]
    assert_rows(fill_with_group_mode(df, "n_rows", by, 0).drop("filled_from"), expected)
    assert_rows(fill_with_group_median(df, "n_rows", by).drop("filled_from"), expected)
    recipe = Recipe(
        repairs=[RecipeStep("group_median", {"column": "n_rows", "by": by})]
    )
    assert_rows(recipe.clean(df).rows, [("a", 1.0, 0), ("a", 1.0, 1), ("b", 7.0, 0)])


def test_model_reports_holdout_error(spark):
    # The residuals around y = 2x alternate between +1 and -1.
    df = spark.range(2000).selectExpr(
        "double(id) AS x", "2D * id + 1 - 2 * (id % 2) AS y"
    )
    recipe = Recipe.from_toml(
        '[[repairs]]\nmethod = "regression"\ntarget = "y"\nfeatures = ["x"]'
    )
    (row,) = recipe.clean(df).reports["holdout_errors"].collect()
    assert (row.method, row.column_name, row.n_filled) == (
        "regression",
        "y",
        row.n_test,
    )
    assert (row.n_test, row.rmse) == (
        pytest.approx(400, abs=60),
        pytest.approx(1, abs=0.01),
    )


def test_random_forests_impute_target_only_when_other_columns_are_finite(spark):
    complete_rows = [(1.0, 10, 0.0), (9.0, 90, 5.0)] * 40
    ineligible_rows = [(None, 10, 0.0), (1.0, None, None), (math.inf, None, 0.0)]
    rows = [*complete_rows, *ineligible_rows, (9.0, None, 5.0), (1.0, 10, math.nan)]
    recipe = Recipe.from_toml(
        '[[repairs]]\nmethod = "forests"\ntargets = ["b", "c"]\ncolumns = ["a", "b", "c"]'
    )
    result = recipe.clean(spark.createDataFrame(rows, "a double, b int, c double"))
    unchanged_rows = [
        (a, b and float(b), c, 0) for a, b, c in (*complete_rows, *ineligible_rows)
    ]
    assert_rows(
        result.rows, [*unchanged_rows, (9.0, 90.0, 5.0, 1), (1.0, 10.0, 0.0, 1)]
    )


def test_source_csv_is_profiled_cleaned_and_published(spark, tmp_path):
    records = [
        "name,No. of staff,ratio,1995",
        '"Ab, St",1,5:5,',
        "Cod,,,",
        ",90,4:6,",
        "Dun,4,5:5,2",
    ]
    (tmp_path / "schools.csv").write_text("\r".join(records), newline="")
    recipe = Recipe.from_toml("""
        required = ["name"]
        single_file = true
        repairs = [
            { method = "mean", column = "No_ of staff" },
            { method = "mode", column = "ratio" },
        ]
        """)
    df = load_with_inferred_schema(spark, str(tmp_path / "schools.csv"))
    result = recipe.publish(df, "schools", str(tmp_path / "out"))

    assert result.account == RunSummary(
        "schools", rows_in=4, rows_out=3, cells_filled=2
    )
    (output_file,) = (tmp_path / "out" / "schools").glob("*.csv")
    header, *lines = output_file.read_text().splitlines()
    assert header == "name,No_ of staff,ratio,1995"
    assert sorted(lines) == ['"Ab, St",1.0,5:5,', "Cod,2.5,5:5,", "Dun,4.0,5:5,2"]
    reports = result.reports
    assert_rows(reports["dropped_rows"], [(None, 90, "4:6", None)])
    assert_rows(reports["gaps_left"].filter("n_missing > 0"), [("1995", 3, 2)])
    medians_df = reports["box_plots"].select("column_name", "median")
    assert_rows(medians_df, [("No_ of staff", 4.0), ("1995", 2.0)])
    top_values_df = reports["frequent_values"].filter("column_name = 'ratio'")
    top_values_df = top_values_df.select("text_value", "n_rows", "place")
    assert_rows(top_values_df, [("5:5", 2, 1), ("4:6", 1, 2), (None, 1, 3)])


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("required = [", "Invalid value"),
        ('needed = ["name"]', "needed"),
        ('required = "name"', "must be a list"),
        ('[[repairs]]\nmethod = "guess"', "'guess' is not one of"),
        ('[[repairs]]\nmethod = "mean"', "column"),
        ('[[repairs]]\nmethod = "mean"\ncolumn = "a"\nby = "b"', "by"),
    ],
)
def test_invalid_recipe_is_rejected(text, complaint):
    with pytest.raises(InvalidRecipeError, match=complaint):
        Recipe.from_toml(text)


def test_unknown_required_column_is_rejected(series):
    with pytest.raises(InvalidRecipeError, match="no column '2012'"):
        Recipe(required=["2011", "2012"]).clean(series)
