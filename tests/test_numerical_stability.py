"""Tests that regressions and correlations are robust to rounding, row order and group count."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gapwright.models.chained import impute_chained
from gapwright.models.linear import fit_linear, fit_per_group, leave_one_group_out
from gapwright.operators.correlation import pairwise_correlations
from gapwright.operators.moments import Moments, group_moments
from gapwright.plans import investment
from gapwright.sources import catalog
from tests.comparing import assert_rows, least_squares, predict_linear, root_mean_square
from tests.made_up import write_dataset


def make_noisy_linear_data(n_rows: int) -> pd.DataFrame:
    rng = np.random.default_rng(1)
    x = rng.normal(50, 5, n_rows)
    y = 3 * x + rng.normal(0, 5, n_rows)
    return pd.DataFrame({"x": x, "y": y, "year": np.arange(n_rows) % 4})


@pytest.mark.parametrize("width", [1, 2, 5, 10])
def test_means_and_covariance_matrix_match_pandas(spark, width):
    pdf = pd.DataFrame(
        np.random.default_rng(width).normal(1e6, 1, (50, width))
    ).add_prefix("c")
    moments = Moments.from_arrow(
        group_moments(spark.createDataFrame(pdf), list(pdf)).toArrow()
    )
    assert moments.n_rows.tolist() == [50]
    assert np.allclose(moments.means[0], pdf.mean(), rtol=1e-12)
    assert np.allclose(moments.covariances[0], pdf.cov(ddof=0))


@pytest.mark.parametrize("order", [1, -1])
def test_excluded_outliers_do_not_affect_correlation_or_fit(spark, order):
    inliers = make_noisy_linear_data(400)

    def with_outliers(y):
        outliers = pd.DataFrame({"x": [99999999.0] * 60, "y": y, "year": 9})
        return spark.createDataFrame(
            pd.concat([outliers, inliers][::order], ignore_index=True)
        )

    correlations_df = pairwise_correlations(with_outliers(np.nan), ["x", "y"])
    assert_rows(correlations_df, [("x", "y", 400, inliers.x.corr(inliers.y))])
    (error,) = (
        predict_linear(least_squares(inliers[["x"]], inliers.y), [[99999999.0]]) - 7
    )
    metrics_df = leave_one_group_out(with_outliers(7.0), "y", ["x"], "year").filter(
        "year = 9"
    )
    assert_rows(metrics_df.select("n_train", "rmse"), [(400, error)])


def test_leave_one_group_out_handles_many_groups(spark):
    pdf = make_noisy_linear_data(10_001).assign(year=range(10_001))
    actual = leave_one_group_out(
        spark.createDataFrame(pdf), "y", ["x"], "year"
    ).toPandas()
    # A row's leave-one-out residual equals its in-sample residual divided by (1 - leverage).
    residuals = pdf.y - predict_linear(least_squares(pdf[["x"]], pdf.y), pdf[["x"]])
    leverages = (1 + (pdf.x - pdf.x.mean()) ** 2 / pdf.x.var(ddof=0)) / len(pdf)
    assert np.allclose(
        actual.sort_values("year").rmse, residuals.abs() / (1 - leverages), atol=1e-9
    )


def test_fit_linear_handles_value_that_overflows_when_squared(spark):
    rows = [(1e200 if i == 0 else 1.0, float(i), 2.0 * i + (i == 0)) for i in range(20)]
    model = fit_linear(
        spark.createDataFrame(rows, "a double, b double, y double"), "y", ["a", "b"]
    )
    assert (1e200 * model.weights["a"], model.weights["b"]) == pytest.approx((1, 2))


@pytest.mark.parametrize("n_groups", [4, 20])
def test_value_that_overflows_when_squared_does_not_corrupt_other_groups(
    spark, n_groups
):
    rows = [
        (n % n_groups, 1.0 if n else 1e200, float(n), 2.0 * n + (n == 0))
        for n in range(20)
    ]
    df = spark.createDataFrame(rows, "g int, a double, b double, y double")
    actual = leave_one_group_out(df, "y", ["a", "b"], "g").filter("g > 0").collect()
    assert [row.rmse for row in actual] == pytest.approx([0] * (n_groups - 1), abs=1e-9)


def numpy_chained_imputation(values: np.ndarray, sweeps: int) -> np.ndarray:
    missing_mask = np.isnan(values)
    values = np.where(missing_mask, np.nanmean(values, axis=0), values)
    for col_idx, is_missing in list(enumerate(missing_mask.T)) * sweeps:
        predictors = np.delete(values, col_idx, axis=1)
        coefs = least_squares(predictors[~is_missing], values[~is_missing, col_idx])
        values[is_missing, col_idx] = predict_linear(coefs, predictors[is_missing])
    return values


@pytest.mark.parametrize(
    ("n_columns", "settings"), [(14, "spark"), (3, "without_broadcasts")]
)
def test_chained_imputation_handles_any_missingness_pattern(
    spark, request, n_columns, settings
):
    request.getfixturevalue(settings)
    rng = np.random.default_rng(2)
    patterns = np.arange(11_000) % (2**n_columns - 1)
    values = rng.normal(size=(len(patterns), 1)) + rng.normal(
        size=(len(patterns), n_columns)
    )
    values[patterns[:, None] >> np.arange(n_columns) & 1 == 1] = np.nan
    pdf = pd.DataFrame(values).add_prefix("x")
    imputed = impute_chained(
        spark.createDataFrame(pdf.reset_index()), list(pdf), sweeps=2
    )
    actual = imputed.rows.toPandas().sort_values("index")[list(pdf)]
    assert root_mean_square(actual - numpy_chained_imputation(values, sweeps=2)) < 1e-9


def test_fit_per_group_detects_collinearity_across_feature_scales(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(1, 20_000, 4000)
    c = rng.integers(100, 500, 4000)
    groups = np.arange(4000) % 100
    pdf = pd.DataFrame({"g": groups, "a": a, "b": a + c - 300, "c": c, "y": a % 977})
    assert (
        fit_per_group(spark.createDataFrame(pdf), "y", ["a", "b", "c"], "g", 30).count()
        == 0
    )


@pytest.fixture(scope="module")
def equal_scores(spark, tmp_path_factory):
    """Write rankings with a million scores of 50.1, nearly all in the first of three countries."""
    data_dir = tmp_path_factory.mktemp("equal")
    countries = ("Ara", "Bel", "Cod")
    write_dataset(data_dir, catalog.COUNTRY_ALIASES, [])
    dimensions = {
        "institute_type": "a",
        "direct_expenditure_type": "b",
        "series_name": "c",
    }
    rows = [
        dimensions | {"country": name, "country_name": name, "y2011": 1.0 + i}
        for i, name in enumerate(countries)
    ]
    write_dataset(data_dir, catalog.EXPENDITURE, rows)
    write_dataset(data_dir, catalog.ATTAINMENT, rows)
    country = F.coalesce(
        F.get(F.lit(list(countries)), F.col("id").cast("int")), F.lit("Ara")
    )
    values = {"country": country, "year": 2011, "score": 50.1, "total_score": 50.1}
    for dataset in (catalog.IMPACT_RANKINGS, catalog.TEACHING_RANKINGS):
        cols = (
            F.lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in dataset.types.items()
        )
        spark.range(1_000_000).select(*cols).write.parquet(
            f"{data_dir}/{dataset.name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        investment.expenditure_vs_score,
        investment.expenditure_lagged_effect,
        investment.attainment_vs_score,
    ],
)
def test_constant_scores_have_null_correlation_at_scale(
    spark, equal_scores, any_lookup_size, query
):
    assert_rows(
        query(spark, equal_scores).select("n_countries", "correlation"), [(3, None)]
    )
