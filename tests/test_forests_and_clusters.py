"""Random forest and clustering tests using holdout accuracy and invariants, not exact outputs."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from gapwright.jobs import training
from gapwright.jobs.cleaning import expenditure_forest_repair_job
from gapwright.models.clustering import cluster_points
from gapwright.models.forest import ForestParams
from gapwright.plans import modelling
from gapwright.plans.rules import REPAIRED_YEARS
from gapwright.sources.catalog import (
    ATTAINMENT,
    EXPENDITURE,
    EXPENDITURE_KEY,
    EXPENDITURE_YEARS,
)
from gapwright.storage.location import Location
from tests.comparing import (
    assert_rows,
    least_squares,
    predict_linear,
    read_as_pandas,
    root_mean_square,
)
from tests.made_up import write_dataset

YEARS = list(EXPENDITURE_YEARS)


class ExpenditureData:
    """Expenditure data in pandas, its complete rows and the missing year of each single-gap row."""

    def __init__(self, data_dir: str):
        self.rows = (
            read_as_pandas(data_dir, EXPENDITURE).set_index("record_id").sort_index()
        )
        null_mask = self.rows[~np.isinf(self.rows[YEARS]).any(axis=1)].isna()
        self.complete = self.rows.loc[null_mask.index[null_mask.sum(axis=1) == 0]]
        missing_columns = null_mask[null_mask.sum(axis=1) == 1].idxmax(axis=1)
        self.lone_gaps = missing_columns[missing_columns.isin(YEARS)]

    def assert_in_range(self, year: str, predictions: pd.Series) -> None:
        assert predictions.between(
            self.complete[year].min(), self.complete[year].max()
        ).all()

    def assert_near_linear(self, year: str, predictions: pd.Series) -> None:
        features = [column for column in YEARS if column != year]
        coefficients = least_squares(self.complete[features], self.complete[year])
        linear_pred = predict_linear(
            coefficients, self.rows.loc[predictions.index, features]
        )
        baseline_error = np.median(np.abs(self.complete[year].mean() - linear_pred))
        assert np.median(np.abs(predictions - linear_pred)) < baseline_error / 2


def index_by_record_id(df) -> pd.DataFrame:
    pandas_df = pd.DataFrame(df.collect(), columns=df.columns)
    return pandas_df.set_index("record_id").sort_index()


def test_repair_job_fills_only_single_gaps_in_target_years(
    spark, data_dir, sample_dir, tmp_path
):
    spending = ExpenditureData(data_dir)
    published = index_by_record_id(
        expenditure_forest_repair_job(spark, data_dir, str(tmp_path))
    )
    repaired = spending.lone_gaps[spending.lone_gaps.isin(REPAIRED_YEARS)]
    filled_years = published.pop("filled_year").dropna()
    assert filled_years.to_dict() == repaired.map(EXPENDITURE_YEARS).to_dict()
    for year, gaps in repaired.groupby(repaired):
        spending.assert_in_range(year, published.loc[gaps.index, year])
        if data_dir == sample_dir:
            spending.assert_near_linear(year, published.loc[gaps.index, year])
        published.loc[gaps.index, year] = np.nan
    pd.testing.assert_frame_equal(published, spending.rows, check_exact=True)

    n_filled = {column: int((repaired == column).sum()) for column in YEARS}
    assert_rows(
        spark.read.parquet(f"{tmp_path}/reports/expenditure/gaps_by_year"),
        [
            (
                year,
                n_filled[column],
                int(spending.rows[column].isna().sum()) - n_filled[column],
            )
            for column, year in EXPENDITURE_YEARS.items()
        ],
    )


def test_saved_forests_predict_all_single_gaps(
    spark, data_dir, sample_dir, tmp_path, monkeypatch
):
    spending = ExpenditureData(data_dir)
    repairs = index_by_record_id(
        training.forest_gap_predictions(spark, data_dir, str(tmp_path))
    )
    assert repairs.year.to_dict() == spending.lone_gaps.map(EXPENDITURE_YEARS).to_dict()
    assert set(repairs.n_train) == {len(spending.complete)}
    for year, gaps in repairs.groupby("year"):
        spending.assert_in_range(f"y{year}", gaps.prediction)
        if data_dir == sample_dir:
            spending.assert_near_linear(f"y{year}", gaps.prediction)

    retrained = training.forest_gap_predictions(spark, data_dir, str(tmp_path))
    pd.testing.assert_frame_equal(
        index_by_record_id(retrained), repairs, check_exact=True
    )
    monkeypatch.delattr(training, "fit_forests")
    reloaded = training.forest_gap_predictions(
        spark, data_dir, str(tmp_path), retrain=False
    )
    pd.testing.assert_frame_equal(
        index_by_record_id(reloaded), repairs, check_exact=True
    )


@pytest.mark.parametrize("n_complete", [0, 1, 3])
def test_forests_handle_tiny_and_constant_training_sets(spark, tmp_path, n_complete):
    complete = dict.fromkeys(EXPENDITURE_KEY, "k") | dict.fromkeys(YEARS, 0.1)
    rows = [complete | {"y2000": None}] + [complete] * n_complete
    repairs = training.forest_gap_predictions(
        spark, write_dataset(tmp_path, EXPENDITURE, rows)
    )
    assert_rows(
        repairs, [(1, "k", "k", "k", 2000, 0.1, n_complete)][:n_complete], tolerance=0
    )


def test_split_holds_out_20_percent_of_complete_rows(spark, data_dir):
    complete = ExpenditureData(data_dir).complete
    split = index_by_record_id(modelling.holdout_split(spark, data_dir))
    assert split.country.to_dict() == complete.country.to_dict()
    by_payer = [group for _, group in split.groupby(complete.direct_expenditure_type)]
    for group in (split, split.iloc[: len(split) // 2], *by_payer):
        assert (
            abs((group.subset == "test").sum() - 0.2 * len(group))
            <= 2 * len(group) ** 0.5 + 1
        )


def test_forest_outperforms_mean_baseline_on_held_out_rows(spark, sample_dir):
    result = index_by_record_id(modelling.forest_holdout_rmse(spark, sample_dir))
    assert (
        result.actual.to_dict() == ExpenditureData(sample_dir).complete.y1995.to_dict()
    )
    test = result[result.subset == "test"]
    train = result[result.subset == "train"]
    (test_rmse,), (baseline_rmse,) = set(result.test_rmse), set(result.baseline_rmse)
    assert test_rmse == pytest.approx(root_mean_square(test.prediction - test.actual))
    assert baseline_rmse == pytest.approx(
        root_mean_square(train.actual.mean() - test.actual)
    )
    assert test_rmse < baseline_rmse
    # One decimal point error dominates both RMSEs, so median absolute error is more informative.
    median_abs_error = (test.prediction - test.actual).abs().median()
    assert median_abs_error < 0.2 * (train.actual.mean() - test.actual).abs().median()


def test_imputers_are_compared_on_same_held_out_rows(spark, sample_dir):
    complete = ExpenditureData(sample_dir).complete
    digests = complete.index.map(
        lambda record_id: hashlib.md5(str(record_id).encode()).hexdigest()
    )
    held_out = np.array([int(digest[:8], 16) % 100 >= 80 for digest in digests])
    train = complete[~held_out]
    test = complete[held_out]
    comparison = modelling.imputer_comparison(spark, sample_dir).collect()
    assert sorted(f"y{row.year}" for row in comparison) == list(REPAIRED_YEARS)
    for row in comparison:
        year = f"y{row.year}"
        features = [column for column in YEARS if column != f"y{row.year}"]
        linear_pred = predict_linear(
            least_squares(train[features], train[year]), test[features]
        )
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.mean_rmse == pytest.approx(
            root_mean_square(train[year].mean() - test[year])
        )
        assert row.linear_rmse == pytest.approx(
            root_mean_square(linear_pred - test[year])
        )
        assert row.forest_rmse < row.mean_rmse
        assert row[f"{row.best_method}_rmse"] == min(row.linear_rmse, row.forest_rmse)


@pytest.fixture(scope="module")
def driven_by_2005(tmp_path_factory):
    """Write expenditure data where y1995 is twice y2005 and the other years are random noise."""
    values = np.random.default_rng(4).uniform(1, 9, (400, 6))
    values[:, 0] = 2 * values[:, 2]
    rows = [
        dict.fromkeys(EXPENDITURE_KEY, "k") | dict(zip(YEARS, row))
        for row in values.tolist()
    ]
    return write_dataset(tmp_path_factory.mktemp("driven"), EXPENDITURE, rows)


def test_feature_importance_ranks_predictive_year_first(spark, driven_by_2005):
    importances = modelling.forest_feature_importance(spark, driven_by_2005)
    totals = importances.groupBy("year").sum("importance")
    assert_rows(totals, [(year, 1.0) for year in EXPENDITURE_YEARS.values()])
    (top_feature,) = importances.filter("year = 1995 AND importance_rank = 1").collect()
    assert top_feature.feature_year == 2005 and top_feature.importance > 0.8


def test_tuning_prefers_deep_trees_to_stumps_and_saves_best_model(
    spark, driven_by_2005, tmp_path
):
    param_grid = [ForestParams(2, 1), ForestParams(8, 1), ForestParams(8, 6)]
    trials = training.forest_tuning(
        spark, driven_by_2005, str(tmp_path), param_grid
    ).collect()
    saved_forests = training.load_forests(
        Location(spark, str(tmp_path)) / training.TUNED_FORESTS
    )
    assert len(trials) == len(param_grid) * len(REPAIRED_YEARS)
    assert {trial.n_test for trial in trials} == {400}
    for column in REPAIRED_YEARS:
        year_trials = [
            trial for trial in trials if trial.year == EXPENDITURE_YEARS[column]
        ]
        (best,) = [trial for trial in year_trials if trial.is_best]
        model = saved_forests[column].model
        assert best.cv_rmse == min(trial.cv_rmse for trial in year_trials)
        assert (model.getNumTrees, model.getMaxDepth()) == (
            best.n_trees,
            best.max_depth,
        )
    assert saved_forests["y1995"].model.getMaxDepth() == 6


def test_prediction_intervals_cover_90_percent_of_masked_values(spark, tmp_path):
    rng = np.random.default_rng(6)
    values = rng.uniform(1, 9, (4000, 1)) + rng.normal(0, 0.3, (4000, 6))
    rows = [
        dict.fromkeys(EXPENDITURE_KEY, "k") | dict(zip(YEARS, row))
        for row in values.tolist()
    ]
    masked = [row.pop(REPAIRED_YEARS[i % 4]) for i, row in enumerate(rows[:1500])]
    data_dir = write_dataset(tmp_path, EXPENDITURE, rows)
    intervals = index_by_record_id(
        modelling.forest_prediction_intervals(spark, data_dir)
    )
    covered = pd.Series(masked, intervals.index).between(
        intervals.lower_bound, intervals.upper_bound
    )
    assert covered.mean() == pytest.approx(modelling.INTERVAL_COVERAGE, abs=0.03)


def test_prediction_interval_lower_bound_is_clipped_at_zero(spark, sample_dir):
    assert (
        index_by_record_id(
            modelling.forest_prediction_intervals(spark, sample_dir)
        ).lower_bound.min()
        == 0
    )


def test_growth_patterns_converge_to_four_stable_clusters(spark, data_dir):
    attainment = (
        read_as_pandas(data_dir, ATTAINMENT).set_index("record_id").sort_index()
    )
    attainment = attainment[list(modelling.SHAPE_YEARS)]
    attainment = attainment[(np.isfinite(attainment) & (attainment > 0)).all(axis=1)]
    result = index_by_record_id(modelling.attainment_pattern_clusters(spark, data_dir))
    patterns = np.stack(result["shape"])
    assert list(result.index) == list(attainment.index)
    assert patterns == pytest.approx(
        attainment.div(attainment.mean(axis=1), axis=0).to_numpy()
    )

    centroids = np.stack(result.groupby("cluster_no").centre.first())
    distances = np.linalg.norm(patterns[:, None] - centroids, axis=2)
    assert len(centroids) == 4 and (distances.argmin(axis=1) == result.cluster_no).all()
    assert result.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    for i, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(patterns[result.cluster_no == i].mean(axis=0) - centroid)
            < 0.01
        )
    rerun = index_by_record_id(modelling.attainment_pattern_clusters(spark, data_dir))
    assert rerun.cluster_no.equals(result.cluster_no)


@pytest.mark.parametrize("n_distinct", [1, 3, 4, 5])
def test_no_cluster_is_empty_when_most_points_are_duplicates(spark, n_distinct):
    points = [[0.1, 0.7]] * 300 + [[0.1 + 1e-5 * i, 0.7] for i in range(n_distinct)]
    df = spark.createDataFrame([(point,) for point in points], "point array<double>")
    cluster_ids = cluster_points(df, "point", 4).select("cluster_no").distinct()
    assert_rows(cluster_ids, [(i,) for i in range(min(n_distinct, 4))])
