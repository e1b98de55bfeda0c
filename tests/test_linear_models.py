"""Tests for linear regression models against NumPy and MLlib reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from gapwright.jobs.cleaning import impact_linear_repair_job
from gapwright.jobs.imputation import expenditure_chained_imputation
from gapwright.jobs.training import linear_model_coefficients, stored_impact_model
from gapwright.models.chained import impute_chained
from gapwright.models.linear import fill_with_regression, fit_linear, fit_per_group
from gapwright.plans.modelling import (
    COUNTRY_FEATURES,
    award_total_score_repair,
    linear_repair_by_country,
    linear_validation_by_edition,
    ranking_score_weights,
)
from gapwright.sources.catalog import (
    AWARD_INDICATORS,
    AWARD_RANKINGS,
    EXPENDITURE,
    EXPENDITURE_YEARS,
    IMPACT_FEATURES,
    IMPACT_INDICATORS,
    IMPACT_RANKINGS,
    TEACHING_INDICATORS,
    TEACHING_RANKINGS,
)
from gapwright.sources.datasets import load
from gapwright.streaming.repairs import stream_linear_repair
from tests.comparing import (
    assert_rows,
    least_squares,
    predict_linear,
    get_physical_plan,
    read_as_pandas,
    root_mean_square,
)

FEATURES = list(IMPACT_FEATURES)
TARGET = "broad_impact"


def filter_finite_rows(pdf: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    return pdf[np.isfinite(pdf[columns]).all(axis=1)]


def expected_predictions(data_dir: str) -> dict[int, float | None]:
    pdf = read_as_pandas(data_dir, IMPACT_RANKINGS).set_index("record_id")
    train = filter_finite_rows(pdf, [*FEATURES, TARGET])
    missing = pdf[pdf[TARGET].isna()]
    imputable = filter_finite_rows(missing, FEATURES)[FEATURES]
    predictions = predict_linear(
        least_squares(train[FEATURES], train[TARGET]), imputable
    )
    return dict.fromkeys(missing.index) | dict(
        zip(imputable.index, predictions.tolist())
    )


def test_fit_linear_matches_mllib(spark, sample_dir):
    df = load(spark, sample_dir, IMPACT_RANKINGS).dropna(subset=[*FEATURES, TARGET])
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df
    )
    mllib_model = LinearRegression(labelCol=TARGET).fit(assembled_df)
    model = fit_linear(df, TARGET, FEATURES)
    assert list(model.weights.values()) == pytest.approx(
        mllib_model.coefficients.toArray(), rel=1e-5
    )
    assert model.intercept == pytest.approx(mllib_model.intercept, rel=1e-5)


def test_regression_handles_collinear_constant_and_large_offset_features(spark):
    rows = [(1e9 + x, 2.0 * x, 0.1, None if x == 4 else 3.0 * x + 1) for x in range(9)]
    df = spark.createDataFrame(
        rows, "far double, twice double, constant double, y double"
    )
    filled_df = fill_with_regression(df, "y", ["far", "twice", "constant"]).filter(
        "n_filled = 1"
    )
    assert_rows(filled_df.select("y"), [(13.0,)], tolerance=1e-6)


def test_regression_imputes_nothing_without_training_rows(spark):
    df = spark.createDataFrame([(1, None), (None, 2)], "x int, y int")
    assert_rows(fill_with_regression(df, "y", ["x"]), [(1, None, 0), (None, 2.0, 0)])


def test_repair_job_changes_only_missing_broad_impact(spark, data_dir):
    predictions = expected_predictions(data_dir)
    target_idx = IMPACT_RANKINGS.columns.index(TARGET)
    expected = [list(row) for row in load(spark, data_dir, IMPACT_RANKINGS).collect()]
    for row in expected:
        row[target_idx] = (
            predictions[row[0]] if row[target_idx] is None else float(row[target_idx])
        )
    assert_rows(impact_linear_repair_job(spark, data_dir), expected, tolerance=1e-7)


def test_streaming_predictions_match_batch_model(spark, data_dir):
    predictions_df = stream_linear_repair(spark, data_dir).select(
        "record_id", "prediction"
    )
    assert_rows(predictions_df, expected_predictions(data_dir).items(), tolerance=1e-7)


def test_coefficients_are_reported_and_stored(spark, data_dir, tmp_path):
    train = filter_finite_rows(
        read_as_pandas(data_dir, IMPACT_RANKINGS), [*FEATURES, TARGET]
    )
    x, y = train[FEATURES], train[TARGET]
    coefs = least_squares(x, y)
    rmse = root_mean_square(predict_linear(coefs, x) - y)
    metrics = len(y), rmse, 1 - rmse**2 / float(np.var(y))
    expected = [
        (*term, *metrics) for term in zip([*FEATURES, "intercept"], coefs.tolist())
    ]
    assert_rows(
        linear_model_coefficients(spark, data_dir, str(tmp_path)),
        expected,
        tolerance=1e-7,
    )
    stored_model = stored_impact_model(spark, str(tmp_path))
    assert [*stored_model.weights.values(), stored_model.intercept] == pytest.approx(
        coefs
    )


def test_ranking_score_weights_and_variance_shares_match_numpy(spark, data_dir):
    teaching_pdf = read_as_pandas(data_dir, TEACHING_RANKINGS)
    expected = []
    for column in ("international", "income"):
        scores = teaching_pdf[column].str.extract(r"\A *([0-9]{1,9}(?:\.[0-9]+)?) *\Z")[
            0
        ]
        teaching_pdf[column] = scores.astype(float)
    for ranking, pdf, total_col, indicators in (
        (
            "award",
            read_as_pandas(data_dir, AWARD_RANKINGS),
            "total_score",
            AWARD_INDICATORS,
        ),
        (
            "impact",
            read_as_pandas(data_dir, IMPACT_RANKINGS),
            "score",
            IMPACT_INDICATORS,
        ),
        ("teaching", teaching_pdf, "total_score", TEACHING_INDICATORS),
    ):
        train = filter_finite_rows(pdf, [*indicators, total_col])
        x, y = train[list(indicators)], train[total_col]
        if y.nunique() < 2:
            continue
        coefs = least_squares(x, y)
        r2 = 1 - root_mean_square(predict_linear(coefs, x) - y) ** 2 / float(np.var(y))
        for name, weight in zip(indicators, coefs.tolist()):
            variance_share = float(weight * x[name].cov(y) / y.var())
            expected.append((ranking, name, weight, variance_share, r2, len(train)))
    assert_rows(ranking_score_weights(spark, data_dir), expected, tolerance=1e-7)


def test_cross_validation_holds_out_each_edition(spark, data_dir):
    pdf = filter_finite_rows(
        read_as_pandas(data_dir, IMPACT_RANKINGS), [*FEATURES, TARGET]
    )
    expected = []
    for year, test in pdf.groupby("year"):
        train = pdf[pdf.year != year]
        coefs = least_squares(train[FEATURES], train[TARGET])
        errors = predict_linear(coefs, test[FEATURES]) - test[TARGET]
        baseline_rmse = root_mean_square(test[TARGET] - train[TARGET].mean())
        metrics = root_mean_square(errors), float(errors.abs().mean()), baseline_rmse
        expected.append((int(year), len(train), len(test), *metrics))
    assert_rows(linear_validation_by_edition(spark, data_dir), expected, tolerance=1e-7)


def test_countries_with_enough_rows_use_their_own_model(spark, data_dir):
    pdf = read_as_pandas(data_dir, IMPACT_RANKINGS)
    features = list(COUNTRY_FEATURES)
    train = filter_finite_rows(pdf, [*features, TARGET])
    global_coefs = least_squares(train[features], train[TARGET])
    coefs_by_country = {
        country: least_squares(rows[features], rows[TARGET])
        for country, rows in train.groupby("country")
        if len(rows) >= 30
        and np.linalg.matrix_rank(rows[features] - rows[features].iloc[0]) == 3
    }
    assert coefs_by_country

    def impute(country, observed, *x):
        if not np.isnan(observed):
            return observed, "given"
        if np.isnan(x).any():
            return None, "none"
        prediction = predict_linear(
            coefs_by_country.get(country, global_coefs), [x]
        ).item()
        return prediction, "country" if country in coefs_by_country else "overall"

    records = pdf[["record_id", "country", TARGET, *features]].itertuples(index=False)
    expected = [
        (record_id, country, *impute(country, *rest))
        for record_id, country, *rest in records
    ]
    assert_rows(linear_repair_by_country(spark, data_dir), expected, tolerance=1e-7)


def test_fit_per_group_skips_rank_deficient_and_small_groups(spark):
    feature_fns = {
        "free": lambda x: x * x,
        "almost collinear": lambda x: 701 * x + (x == 3),
        "collinear": lambda x: 701 * x + 5,
        "constant": lambda _: 17,
    }
    rows = [
        (g, 37 * x, b(x), 74 * x - b(x) + 1)
        for g, b in feature_fns.items()
        for x in range(31)
    ]
    rows += [("few", x, x * x, x) for x in range(29)]
    df = spark.createDataFrame(rows, "g string, a int, b int, y int")
    assert_rows(
        fit_per_group(df, "y", ["a", "b"], "g", min_rows=30),
        [("free", 31, 1.0, 2.0, -1.0), ("almost collinear", 31, 1.0, 2.0, -1.0)],
        tolerance=1e-4,
    )


def test_chained_imputation_matches_sequential_regressions(spark, data_dir, tmp_path):
    pdf = read_as_pandas(data_dir, EXPENDITURE)
    raw_values = pdf[list(EXPENDITURE_YEARS)].to_numpy()
    has_data = np.isfinite(raw_values).any(axis=1)
    missing_mask = ~np.isfinite(raw_values[has_data])
    values = np.where(missing_mask, np.nan, raw_values[has_data])
    values = np.where(missing_mask, np.nanmean(values, axis=0), values)
    changes = []
    for sweep in range(1, 6):
        previous = values.copy()
        for year_idx, is_missing in enumerate(missing_mask.T):
            predictors = np.delete(values, year_idx, axis=1)
            coefs = least_squares(
                predictors[~is_missing], values[~is_missing, year_idx]
            )
            values[is_missing, year_idx] = predict_linear(coefs, predictors[is_missing])
        changes.append((sweep, float(np.abs(values - previous).max())))

    filled_rows = zip(
        pdf.record_id[has_data], values.tolist(), missing_mask.sum(axis=1).tolist()
    )
    expected = [
        (record_id, *amounts, n_filled) for record_id, amounts, n_filled in filled_rows
    ]
    expected += [(record_id, *[None] * 6, 0) for record_id in pdf.record_id[~has_data]]
    assert_rows(
        expenditure_chained_imputation(spark, data_dir, str(tmp_path)), expected, 1e-7
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/reports/imputation_convergence"), changes, 1e-7
    )


def test_chained_imputation_skips_empty_rows_and_columns(spark):
    rows = [
        (1.0, None, 2.0),
        (2.0, None, 4.0),
        (3.0, np.inf, None),
        (np.nan, None, None),
    ]
    df = spark.createDataFrame(rows, "a double, void double, b double")
    assert_rows(
        impute_chained(df, df.columns).rows,
        [
            (1.0, None, 2.0, 0),
            (2.0, None, 4.0, 0),
            (3.0, None, 6.0, 1),
            (None, None, None, 0),
        ],
    )


def test_missing_totals_use_per_year_model_with_global_fallback(spark, data_dir):
    pdf = read_as_pandas(data_dir, AWARD_RANKINGS).set_index("record_id")
    features = list(AWARD_INDICATORS)
    is_missing = pdf.total_score.isna()
    train = filter_finite_rows(pdf, [*features, "total_score"])
    expected = {
        record_id: (total, "given") for record_id, total in pdf.total_score.items()
    }
    expected |= dict.fromkeys(pdf.index[is_missing], (None, "none"))
    for year, missing in filter_finite_rows(pdf[is_missing], features).groupby(
        "year", dropna=False
    ):
        year_train = train[train.year == year]
        rows, source = (
            (year_train, "year") if len(year_train) >= 30 else (train, "overall")
        )
        totals = predict_linear(
            least_squares(rows[features], rows.total_score), missing[features]
        )
        expected |= {
            record_id: (total, source)
            for record_id, total in zip(missing.index, totals.tolist())
        }
    repaired_df = award_total_score_repair(spark, data_dir).drop(
        "university_name", "year"
    )
    assert_rows(
        repaired_df,
        [(record_id, *row) for record_id, row in expected.items()],
        tolerance=1e-6,
    )


def test_fit_per_group_plan_size_is_bounded_with_many_features(spark, awkward_dir):
    df = load(spark, awkward_dir, IMPACT_RANKINGS)
    models_df = fit_per_group(df, TARGET, FEATURES[:5], "year", min_rows=30)
    assert len(get_physical_plan(models_df)) < 100_000
