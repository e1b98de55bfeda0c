"""Check panel regression, nearest peers and generic jobs against NumPy or hand-computed results."""

import csv
import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from gapwright.jobs.model_repairs import AWARD_FEATURES, recipe_repair_job
from gapwright.jobs.profiling import profile_tables
from gapwright.jobs.varying_files import extra_columns_clean_job
from gapwright.operators.peers import _grow_tree, nearest_peers
from gapwright.plans.investment import investment_panel_regression
from gapwright.plans.rules import DEGREE_SERIES
from gapwright.sources import catalog
from tests.comparing import (
    assert_rows,
    least_squares,
    predict_linear,
    read_as_pandas,
    root_mean_square,
)
from tests.made_up import write_dataset


@pytest.mark.parametrize("attainment_varies", [True, False])
def test_panel_regression_matches_dummy_variable_ols(
    spark, tmp_path, attainment_varies
):
    rng = np.random.default_rng(1)
    years = (2005, 2009, 2011)
    country_years = [
        (f"c{i}", year) for i in range(30) for year in years if rng.random() < 0.7
    ]
    panel = pd.DataFrame(country_years, columns=["country", "year"])
    panel[["spending", "attainment", "score"]] = rng.normal(20, 3, (len(panel), 3))
    if not attainment_varies:
        panel["attainment"] = (
            panel.groupby("country").attainment.transform("first") + panel.year
        )
    rows = panel.to_dict("records")
    category = {
        "institute_type": "Tertiary Level ",
        "direct_expenditure_type": "Combined",
    }
    series = [
        row | {"country_name": row["country"], "series_name": DEGREE_SERIES}
        for row in rows
    ]
    tables = {
        catalog.COUNTRY_ALIASES.name: [],
        catalog.IMPACT_RANKINGS.name: rows,
        catalog.EXPENDITURE.name: [
            r | category | {f"y{r['year']}": r["spending"]} for r in rows
        ],
        catalog.ATTAINMENT.name: [
            r | {f"y{r['year'] - 1}": r["attainment"]} for r in series
        ],
    }
    for name, table_rows in tables.items():
        write_dataset(tmp_path, getattr(catalog, name.upper()), table_rows)

    expected, terms = [], ["spending", "attainment"]
    fixed_effects = pd.get_dummies(panel[["country", "year"]].astype(str), dtype=float)
    for model, controls in (
        ("pooled", np.ones((len(panel), 1))),
        ("within", fixed_effects),
    ):
        x = np.hstack([panel[terms], controls])
        x_pinv = np.linalg.pinv(x, 1e-12)
        influence = pd.DataFrame(x_pinv[:2].T).mul(
            panel.score - x @ x_pinv @ panel.score, axis=0
        )
        std_errors = np.linalg.norm(influence.groupby(panel.country).sum(), axis=0)
        for term, *estimates in zip(
            terms, (x_pinv @ panel.score).tolist(), std_errors.tolist()
        ):
            estimates = (
                estimates if attainment_varies or model == "pooled" else (None, None)
            )
            expected.append(
                (model, term, *estimates, len(panel), panel.country.nunique())
            )
    assert_rows(investment_panel_regression(spark, str(tmp_path)), expected, 1e-7)


@pytest.mark.parametrize("n_points", [3, 600])
def test_nearest_peers_are_exact_across_cells_and_duplicate_points(spark, n_points):
    values = np.random.default_rng(2).lognormal(0, 2, (n_points, 3)).round(1)
    values[::3] = values[0]
    points = {f"p{i}": point for i, point in enumerate(values.tolist())}
    df = spark.createDataFrame(
        [(key, *point) for key, point in points.items()], ["key", *"xyz"]
    )
    peers = sorted(nearest_peers(df, "key", list("xyz"), k=5, cell_points=20).collect())
    expected_distances = [
        distance
        for key in sorted(points)
        for distance in sorted(
            math.dist(points[key], point) for point in points.values()
        )[1:6]
    ]
    assert [row.distance for row in peers] == pytest.approx(expected_distances)
    peer_distances = [math.dist(points[row.key], points[row.peer_key]) for row in peers]
    assert peer_distances == pytest.approx(expected_distances)
    assert len(
        {(row.key, row.peer_key) for row in peers if row.key != row.peer_key}
    ) == len(peers)


def test_nearest_peers_are_exact_beyond_sampled_tree_levels(
    spark, monkeypatch, any_lookup_size
):
    def grow_tree_checked(sample, depth):
        assert len(sample) <= 64 and depth == 1
        return _grow_tree(sample, depth)

    monkeypatch.setattr("gapwright.operators.peers._grow_tree", grow_tree_checked)
    monkeypatch.setattr("gapwright.operators.peers._SAMPLED_LEVELS", 1, raising=False)
    values = np.random.default_rng(3).lognormal(0, 2, (120, 3)).round(1)
    values[::7] = values[0]
    rows = [(f"p{i:03}", *point) for i, point in enumerate(values.tolist())]
    df = spark.createDataFrame(rows, ["key", *"xyz"])
    peers = sorted(nearest_peers(df, "key", list("xyz"), k=5, cell_points=16).collect())
    distances = np.sort(np.linalg.norm(values[:, None] - values, axis=2))
    assert [row.distance for row in peers] == pytest.approx(
        distances[:, 1:6].ravel().tolist()
    )


def test_undeclared_columns_are_preserved_or_rejected(spark, tmp_path):
    # Synthetic input files.
    contents = [
        'ns,b.x,university_name,award,B\r4,"1,2",Ab,1,\r,,Cod,2,z\r9,,,1,\r9,,Dun,x,\r9,,"Dun,1,',
        "university_name,award,ns,b\nEa,3,2,y\nEa,3",
        "university_name,award,ns\nFa,5,",
        "university_name,award,ns,ns\nGa,1,1,1",
        None,
    ]
    files = [{"dataset": "award_rankings", "content": content} for content in contents]
    data_dir = write_dataset(tmp_path / "in", catalog.LANDED_FILES, files)
    expected = [
        (1, 1, "Ab", 1.0, 4.0, ["b.x"], ["1,2"]),
        (1, 2, "Cod", 2.0, 3.0, ["B"], ["z"]),
        (2, 1, "Ea", 3.0, 2.0, ["b"], ["y"]),
        (3, 1, "Fa", 5.0, 3.0, [], []),
    ]
    assert_rows(extra_columns_clean_job(spark, data_dir, str(tmp_path)), expected)
    lines = next((tmp_path / "award_delivered").glob("*.csv")).read_text().splitlines()
    assert next(csv.reader(lines)) == [
        "university_name",
        "award",
        "ns",
        "B",
        "b",
        "b.x",
    ]
    reasons = (
        "missing:university_name bad_number:award damaged_quoting wrong_field_count"
    )
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/award_deliveries").select(
        "reason"
    )
    assert_rows(quarantined, zip([*reasons.split(), "bad_header", "empty"]))
    strict = extra_columns_clean_job(spark, data_dir, str(tmp_path), keep_extra=False)
    assert_rows(strict, [(3, 1, "Fa", 5.0, None, [], [])])


def test_profile_ranks_values_and_flags_all_modes(spark, tmp_path):
    rows = [(None, 0.0), (None, -0.0), (None, math.nan), ("", math.nan), (" ", None)]
    df = spark.createDataFrame(rows, "place string, n_rows double")
    expected = [
        ("t", "place", 1, None, None, 3, 0.6, False, 3, 3),
        ("t", "place", 2, "", None, 1, 0.2, True, 3, 3),
        ("t", "place", 3, " ", None, 1, 0.2, True, 3, 3),
        ("t", "n_rows", 1, None, 0.0, 2, 0.4, True, 3, 1),
        ("t", "n_rows", 2, None, math.nan, 2, 0.4, True, 3, 1),
        ("t", "n_rows", 3, None, None, 1, 0.2, False, 3, 1),
    ]
    assert_rows(profile_tables({"t": df}, str(tmp_path)), expected)


def test_models_impute_missing_values_and_are_evaluated_on_held_out_schools(
    spark, sample_dir
):
    rankings = read_as_pandas(sample_dir, catalog.AWARD_RANKINGS)
    features = list(AWARD_FEATURES)
    rankings = rankings.set_index("record_id").sort_index()
    names = rankings.university_name.fillna("")
    digests = (hashlib.md5(name.encode()).hexdigest() for name in names)
    held_out = np.array([int(digest[:8], 16) % 100 >= 80 for digest in digests])
    complete = np.isfinite(rankings[[*features, "ns"]]).all(axis=1)
    train = rankings[complete & ~held_out]
    test = rankings[complete & held_out]
    coefficients = least_squares(train[features], train.ns)
    predicted = pd.Series(
        predict_linear(coefficients, rankings[features]), rankings.index
    )

    result = (
        recipe_repair_job(spark, sample_dir)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    assert np.allclose(result.ns, rankings.ns.fillna(predicted), equal_nan=True)
    assert np.allclose(
        result.ns_rmse, root_mean_square(predicted[test.index] - test.ns)
    )
    assert np.allclose(
        result.ns_baseline_rmse, root_mean_square(test.ns - train.ns.mean())
    )
    assert (result.award.isna() == (rankings.award.isna() & predicted.isna())).all()
    assert (result.award_rmse < result.award_baseline_rmse).all()
