"""Pooled OLS and fixed-effects panel regression, with standard errors clustered by entity."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwright.operators.moments import Moments, group_moments
from gapwright.operators.reshape import alias_all
from gapwright.session import run_concurrently
from gapwright.storage.workspace import materialize, create_literal_df

# Terms are identifiable if more than this fraction of their variance remains after fixed effects.
_IDENTIFIABILITY_TOLERANCE = 1e-11

_ESTIMATES_SCHEMA = (
    "model string, term string, coefficient double, std_error double, "
    "n_observations bigint, n_entities bigint"
)


def fit_panel_regression(
    df: DataFrame,
    target: str,
    terms: Sequence[str],
    entity: str,
    period: str,
    periods: Sequence,
) -> DataFrame:
    """Regress ``target`` on ``terms``, given one complete row per entity and period in ``periods``.

    The 'pooled' model has an intercept; the 'within' model has entity and period fixed effects.
    Entity effects are removed by demeaning, so any number of entities is supported. A model's
    estimates are null unless all of its terms are identifiable.
    """
    raw_cols = [*terms, target]
    dummies = [(F.col(period) == p).cast("double") for p in periods]
    window = Window.partitionBy(entity)
    values = [*map(F.col, raw_cols), *dummies]
    demeaned = {
        f"_within{i}": value - F.avg(value).over(window)
        for i, value in enumerate(values)
    }
    panel_df = materialize(df.select(entity, *raw_cols, *alias_all(demeaned)))
    columns = [*raw_cols, *demeaned]
    moments = Moments.from_arrow(group_moments(panel_df, columns).toArrow())
    pooled_idx, within_idx = np.split(np.arange(len(columns)), [len(raw_cols)])
    n_entities, *fits = run_concurrently(
        df.sparkSession,
        panel_df.select(entity).distinct().count,
        lambda: _estimate_coefficients(
            panel_df, entity, columns, moments, pooled_idx, len(terms)
        ),
        lambda: _estimate_coefficients(
            panel_df, entity, columns, moments, within_idx, len(terms)
        ),
    )
    estimates = (
        (model, term, *estimate, moments.n_rows.item(), n_entities)
        for model, fit in zip(("pooled", "within"), fits)
        for term, estimate in zip(terms, fit)
    )
    return create_literal_df(df.sparkSession, estimates, _ESTIMATES_SCHEMA)


def _estimate_coefficients(
    df: DataFrame,
    entity: str,
    columns: list[str],
    moments: Moments,
    indices: np.ndarray,
    k: int,
) -> list[tuple]:
    """Return (coefficient, standard error) for the first ``k`` columns selected by ``indices``.

    The remaining indices select the target, followed by the controls.
    """
    null_estimates = [(None, None)] * k
    (means,), (covariance,) = moments.means, moments.covariances
    if not np.isfinite(covariance).all():
        return null_estimates
    model_cov = covariance[np.ix_(indices, indices)]
    controls = slice(k + 1, None)
    control_coefs = model_cov[: k + 1, controls] @ np.linalg.pinv(
        model_cov[controls, controls], _IDENTIFIABILITY_TOLERANCE
    )
    # These weights partial the controls out of the terms and the target.
    residualizer = np.hstack([np.eye(k + 1), -control_coefs])
    partial_cov = residualizer @ model_cov @ residualizer.T
    scales = np.sqrt(
        np.diag(model_cov)[:k]
        + _IDENTIFIABILITY_TOLERANCE * (np.diag(covariance) + means**2)[:k]
    )
    scales[scales == 0] = 1
    if (
        np.linalg.eigvalsh(partial_cov[:k, :k] / np.outer(scales, scales))[0]
        < _IDENTIFIABILITY_TOLERANCE
    ):
        return null_estimates
    inverse_cov = np.linalg.inv(partial_cov[:k, :k])
    coefficients = inverse_cov @ partial_cov[:k, k]

    def combine_columns(weights: np.ndarray) -> Column:
        centred = (F.col(columns[i]) - float(means[i]) for i in indices)
        return sum(value * weight for value, weight in zip(centred, weights.tolist()))

    residual = combine_columns(residualizer[k] - coefficients @ residualizer[:k])
    # Each entity's influence on each coefficient. The sandwich variance is their sum of squares.
    influence = inverse_cov @ residualizer[:k] / moments.n_rows.item()
    sums = {
        f"_pull{i}": F.sum(combine_columns(w) * residual)
        for i, w in enumerate(influence)
    }
    influence_df = df.groupBy(entity).agg(*alias_all(sums))
    std_errors = influence_df.agg(
        *(F.sqrt(F.sum(F.pow(name, 2))) for name in sums)
    ).first()
    return list(zip(coefficients.tolist(), std_errors))
