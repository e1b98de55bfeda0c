"""Tests that approximate quartiles and distinct counts stay within their error bounds."""

import numpy as np
import pytest

from gapwright.plans.descriptions import attainment_summary
from gapwright.plans.distributions import (
    broad_impact_fences_approx,
    country_score_quartiles_approx,
)
from gapwright.plans.frequencies import distinct_counts_approx
from gapwright.sources.catalog import ATTAINMENT, ATTAINMENT_YEARS, IMPACT_RANKINGS
from tests.comparing import read_as_pandas


def assert_quartiles(row, column, rank_error: float) -> np.ndarray:
    values = np.sort(column[np.isfinite(column)].to_numpy())
    assert row.n_values == len(values)
    assert row.q1 <= row.median <= row.q3
    rank_tolerance = rank_error * len(values) + 1
    for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        ranks = np.flatnonzero(values == estimate) + 1
        assert np.abs(ranks - quantile * len(values)).min() <= rank_tolerance
    return values


def test_iqr_fences_use_quartiles_within_one_percent_rank_error(spark, data_dir):
    (row,) = broad_impact_fences_approx(spark, data_dir).collect()
    assert_quartiles(row, read_as_pandas(data_dir, IMPACT_RANKINGS).broad_impact, 0.01)
    assert row.iqr == row.q3 - row.q1
    assert (row.lower_fence, row.upper_fence) == (
        row.q1 - 1.5 * row.iqr,
        row.q3 + 1.5 * row.iqr,
    )


def test_quartiles_are_computed_for_every_country(spark, data_dir):
    rankings = read_as_pandas(data_dir, IMPACT_RANKINGS)
    rankings = rankings[np.isfinite(rankings.score)]
    rows = country_score_quartiles_approx(spark, data_dir).collect()
    assert sorted(repr(row.country) for row in rows) == sorted(
        map(repr, set(rankings.country))
    )
    for row in rows:
        assert_quartiles(
            row, rankings.score[rankings.country.isin([row.country])], 0.01
        )


def test_attainment_summary_has_exact_moments(spark, data_dir):
    attainment = read_as_pandas(data_dir, ATTAINMENT)
    rows = attainment_summary(spark, data_dir).collect()
    assert sorted(row.year for row in rows) == list(ATTAINMENT_YEARS.values())
    for row in rows:
        values = assert_quartiles(row, attainment[f"y{row.year}"], 0.0001)
        assert (row.mean, row.stddev) == pytest.approx(
            (values.mean(), values.std(ddof=1))
        )
        assert (row.min_value, row.max_value) == (values[0], values[-1])


def test_approx_distinct_counts_include_null_and_empty_strings(spark, data_dir):
    rankings = read_as_pandas(data_dir, IMPACT_RANKINGS)
    labels = rankings.year.map(
        lambda year: "unknown" if np.isnan(year) else str(int(year))
    )
    editions = {**dict(list(rankings.groupby(labels))), "all": rankings}
    rows = distinct_counts_approx(spark, data_dir).collect()
    assert sorted(row.edition for row in rows) == sorted(editions)
    for edition, n_rows, *estimates in rows:
        exact = editions[edition][["institution", "country", "broad_impact"]].nunique(
            dropna=False
        )
        assert n_rows == len(editions[edition])
        assert estimates == pytest.approx(exact.tolist(), rel=0.03)
