"""Tests for balance checks, drift, duplicate counts and backtests against known results."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from gapwright.operators.drift import period_drift
from gapwright.operators.keys import count_duplicate_rows
from gapwright.plans.backtests import impact_repair_backtest
from gapwright.plans.balances import (
    expenditure_balance_breaks,
    expenditure_balance_repair,
)
from gapwright.sources.catalog import EXPENDITURE, IMPACT_FEATURES, IMPACT_RANKINGS
from tests.comparing import (
    assert_rows,
    least_squares,
    predict_linear,
    read_as_pandas,
    root_mean_square,
)
from tests.made_up import write_dataset


@pytest.fixture
def one_budget(tmp_path):
    columns = (
        "direct_expenditure_type",
        "y1995",
        "y2000",
        "y2005",
        "y2009",
        "y2010",
        "y2011",
    )
    payers = [
        ("State", 3.1, None, 31.0, 2.0, 1.0, 1.0),
        ("State ", 3.1, None, 31.0, 2.0, 1.5, 1.0),
        ("Household", math.nan, 0.2, 0.5, None, 1.0, 1.0),
        ("Combined", 3.6, 1.2, 3.6, 1.0, None, 2.1),
    ]
    budget_key = {"country": " Ara", "institute_type": "Every Level "}
    rows = [budget_key | dict(zip(columns, payer)) for payer in payers]
    return write_dataset(tmp_path, EXPENDITURE, rows)


def test_balance_repair_derives_third_payer_unless_conflicting_or_negative(
    spark, one_budget
):
    repaired = expenditure_balance_repair(spark, one_budget)
    assert_rows(
        repaired.select("record_id", "y1995", "y2000", "y2009", "y2010", "n_filled"),
        [
            (1, 3.1, 1.0, 2.0, 1.0, 1),
            (2, 3.1, 1.0, 2.0, 1.5, 1),
            (3, 0.5, 0.2, None, 1.0, 1),
            (4, 3.6, 1.2, 1.0, None, 0),
        ],
        tolerance=0,
    )


def test_balance_repair_does_not_propagate_decimal_point_errors(spark, tmp_path):
    budget_key = {"country": "Ara", "institute_type": "Every Level "}
    payers = [("State", 3, 3, 31), ("Household", 1, 1, 1), ("Combined", 4, None, None)]
    columns = ("direct_expenditure_type", "y1995", "y2000", "y2005")
    rows = [budget_key | dict(zip(columns, payer)) for payer in payers]
    data_dir = write_dataset(tmp_path, EXPENDITURE, rows)
    combined = expenditure_balance_repair(spark, data_dir).filter("record_id = 3")
    assert_rows(combined.select("y2000", "y2005"), [(4.0, None)])


def test_balance_check_flags_decimal_point_errors_but_tolerates_rounding(
    spark, one_budget
):
    expected = [("Ara", "Every Level", 2005, 31.0, 0.5, 3.6, -27.9)]
    assert_rows(expenditure_balance_breaks(spark, one_budget), expected)


def test_drift_ranges_from_zero_to_one_and_skips_empty_periods(spark, any_task_size):
    periods = {1: [1, 2], 2: [1, 1, 2, 2], 3: [None], 5: [2, 3], 6: [9], None: [0]}
    rows = [(period, x) for period, values in periods.items() for x in values]
    drift = period_drift(
        spark.createDataFrame(rows, "period int, x int"), ["x"], "period"
    )
    assert_rows(
        drift.select(
            "period", "previous_period", "n_values", "mean_change", "distance"
        ),
        [(2, 1, 4, 0.0, 0.0), (5, 2, 2, 1.0, 0.5), (6, 5, 1, 6.5, 1.0)],
    )


def test_duplicate_count_distinguishes_null_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), *[(None, None)] * 3]
    df = spark.createDataFrame(rows, "x string, y string")
    assert_rows(count_duplicate_rows(df, df.columns), [(7, 2, 3)])


def test_backtest_evaluates_each_repair_method_on_held_out_values(spark, data_dir):
    rankings = read_as_pandas(data_dir, IMPACT_RANKINGS)
    features = list(IMPACT_FEATURES)
    rankings["school"] = (
        rankings.institution.str.strip(" ").str.lower().replace("", None)
    )

    def is_held_out(row) -> bool:
        parts = (row.school, None if pd.isna(row.year) else f"{row.year:.0f}")
        key = ":".join(part for part in parts if isinstance(part, str))
        return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 100 >= 80

    labeled = rankings.dropna(subset="broad_impact")
    held_out = labeled.apply(is_held_out, axis=1)
    train = labeled[~held_out]
    test = labeled[held_out]
    means = train.groupby(["school", "year"]).broad_impact.mean()

    def interpolate_from_history(row) -> float:
        if pd.isna(row.year) or row.school not in means.index:
            return math.nan
        return np.interp(row.year, means[row.school].index, means[row.school])

    finite_train, finite_test = (
        df[np.isfinite(df[features]).all(axis=1)] for df in (train, test)
    )
    coefficients = least_squares(finite_train[features], finite_train.broad_impact)
    medians = train.groupby("country").broad_impact.median()
    imputations = {
        "mean": pd.Series(train.broad_impact.mean(), test.index),
        "country_median": test.country.map(medians).fillna(train.broad_impact.median()),
        "school_history": test.apply(interpolate_from_history, axis=1).dropna(),
        "regression": pd.Series(
            predict_linear(coefficients, finite_test[features]), finite_test.index
        ),
    }

    def compute_metrics(imputed: pd.Series) -> tuple:
        actual = test.broad_impact[imputed.index]
        errors = imputed - actual
        metrics = (root_mean_square(errors), errors.abs().mean(), errors.mean())
        return (
            len(imputed),
            *metrics,
            imputed.std() / actual.std(),
            imputed.min(),
            imputed.max(),
        )

    expected = [
        (method, len(test), *compute_metrics(imputed))
        for method, imputed in imputations.items()
    ]
    assert_rows(impact_repair_backtest(spark, data_dir), expected, tolerance=1e-6)
