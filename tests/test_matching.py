"""Tests for nearest-neighbour imputation against a brute-force donor search."""

import math
import random

import numpy as np

from gapwright.models.matching import fill_from_nearest
from gapwright.plans.modelling import impact_matched_repair
from gapwright.sources.catalog import IMPACT_FEATURES, IMPACT_RANKINGS
from tests.comparing import assert_rows, least_squares, predict_linear, read_as_pandas


def test_finds_nearest_donor_across_consecutive_missing_values(spark, any_task_size):
    rng = random.Random(3)
    donor_positions = [*range(-20, 0), 0, 0, 0, *range(150, 170, 2)]
    donors = [(float(pos), rng.randrange(100)) for pos in donor_positions]
    missing_positions = [i / 2 for i in range(-80, 400)] + [-0.0, 75.0, 75.0]
    non_finite_rows = [
        (pos, value) for pos in (None, math.nan, math.inf) for value in (None, 7)
    ]
    rows = [*donors, *non_finite_rows, *((pos, None) for pos in missing_positions)]

    def get_donor_value(pos: float) -> int:
        return min((abs(donor_pos - pos), value) for donor_pos, value in donors)[1]

    filled_df = fill_from_nearest(
        spark.createDataFrame(rows, "at double, x int"), "x", "at"
    )
    unchanged = [(*row, 0) for row in (*donors, *non_finite_rows)]
    assert_rows(
        filled_df,
        [*unchanged, *((pos, get_donor_value(pos), 1) for pos in missing_positions)],
    )


def test_predictive_mean_matching_uses_donor_with_nearest_prediction(spark, data_dir):
    pdf = read_as_pandas(data_dir, IMPACT_RANKINGS)
    features = list(IMPACT_FEATURES)
    valid = pdf[np.isfinite(pdf[features]).all(axis=1)]
    donors, recipients = (
        valid.dropna(subset="broad_impact"),
        valid[valid.broad_impact.isna()],
    )
    donors = donors.sort_values("broad_impact")
    coefs = least_squares(donors[features], donors.broad_impact)
    donor_preds, recipient_preds = (
        predict_linear(coefs, rows[features]) for rows in (donors, recipients)
    )
    nearest_idx = np.abs(recipient_preds[:, None] - donor_preds).round(7).argmin(axis=1)
    pdf.loc[recipients.index, "broad_impact"] = donors.broad_impact.to_numpy()[
        nearest_idx
    ]

    expected = [
        (
            row.record_id,
            None if math.isnan(impact) else int(impact),
            int(idx in recipients.index),
        )
        for (idx, row), impact in zip(pdf.iterrows(), pdf.broad_impact)
    ]
    assert_rows(
        impact_matched_repair(spark, data_dir).drop("institution", "year"), expected
    )
