"""Ordinary least squares from means and covariances.

One aggregation yields the sufficient statistics for a fit, and per-group moments can be pooled.
Any number of related fits can therefore share a single scan. The fit stays exact with collinear
features, where MLlib's solver falls back to an approximation. A fitted model is a plain column
expression.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import all_finite, finite_or_null
from gapwright.models.metrics import mae, rmse
from gapwright.operators.fill import fill_from_first_available, fill_missing
from gapwright.operators.lookup import Lookup
from gapwright.operators.moments import (
    MOMENT_COLUMNS,
    RANK_TOLERANCE,
    Moments,
    group_moments,
)
from gapwright.operators.reshape import alias_all
from gapwright.session import run_concurrently
from gapwright.storage.location import Location
from gapwright.storage.workspace import materialize_with_metrics, create_literal_df

# Values up to this magnitude can be squared and summed over any number of rows without overflow.
_MAX_SAFE_MAGNITUDE = 1e140


@dataclass(frozen=True)
class LinearModel:
    """A linear model with feature ``weights`` and an ``intercept``, fitted on ``n_train`` rows."""

    weights: dict[str, float]
    intercept: float
    n_train: int

    def formula(self) -> Column:
        """Return the prediction expression, assuming all features are finite."""
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def predict(self) -> Column:
        """Return the prediction, or null if a feature is not finite or ``n_train`` is zero."""
        return F.when(
            all_finite(self.weights) & F.lit(self.n_train > 0), self.formula()
        )

    def save(self, location: Location) -> None:
        """Save the model to a new JSON file."""
        location.write_json(asdict(self))

    @classmethod
    def load(cls, location: Location) -> "LinearModel":
        """Load a saved model."""
        return cls(**location.read_json())


def fit_linear(df: DataFrame, target: str, features: Sequence[str]) -> LinearModel:
    """Fit ``target``, with an intercept, on all rows where it and every feature are finite."""
    return fit_per_target(df, [target], [*features, target])[target]


def fit_per_target(
    df: DataFrame, targets: Sequence[str], columns: Sequence[str]
) -> dict[str, LinearModel]:
    """Fit each target on the other ``columns``, from one scan of the rows where all are finite."""
    moments, scales = _complete_case_moments(df, columns)

    def fit(target: int) -> LinearModel:
        weights, intercept = moments.least_squares(target)
        named_weights = dict(zip(columns, (weights * scales[target] / scales).tolist()))
        del named_weights[columns[target]]
        return LinearModel(
            named_weights, float(intercept * scales[target]), moments.n_rows.item()
        )

    untrained = LinearModel({}, 0.0, 0)
    has_rows = moments.n_rows.item() > 0
    return {
        name: fit(columns.index(name)) if has_rows else untrained for name in targets
    }


def decompose_variance(
    df: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Fit ``target`` and return each feature's weight and share of the target's variance.

    A share is the weight times the feature's covariance with the target, divided by the target's
    variance (Pratt's measure). The shares sum to r2. The result is empty unless the target varies.
    """
    moments, scales = _complete_case_moments(df, [*features, target])
    covariances, rows = moments.covariances[0, -1], []
    if covariances[-1] > 0:
        weights, _ = moments.least_squares(len(features))
        shares = weights * covariances / covariances[-1]
        terms = zip(features, weights * scales[-1] / scales, shares)
        rows = [(*term, shares.sum(), moments.n_rows.item()) for term in terms]
    schema = "feature string, weight double, variance_share double, r2 double, n_train bigint"
    return create_literal_df(df.sparkSession, rows, schema)


def with_feature_columns(
    df: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Add the features as an array, the target, and row_use: 'train', 'predict' or 'unusable'."""
    usable = all_finite(features)
    row_use = (
        F.when(~usable, "unusable")
        .when(F.col(target).isNull(), "predict")
        .otherwise("train")
    )
    return df.withColumns(
        {
            "features": F.when(usable, F.array(*features).cast("array<double>")),
            "target": F.col(target).cast("double"),
            "row_use": row_use,
        }
    )


def fill_with_regression(
    df: DataFrame, target: str, features: Sequence[str]
) -> DataFrame:
    """Impute missing ``target`` values by linear regression. The column becomes a double."""
    return fill_missing(df, {target: fit_linear(df, target, features).predict()})


def fill_with_group_regressions(
    df: DataFrame, target: str, features: Sequence[str], by: str, min_rows: int
) -> DataFrame:
    """Impute ``target`` with per-group models, using an overall model for groups without one.

    filled_from is 'given', the column name passed as ``by``, 'overall' or 'none'.
    """
    models, overall_model = run_concurrently(
        df.sparkSession,
        lambda: Lookup(fit_per_group(df, target, features, by, min_rows), [by]),
        lambda: fit_linear(df, target, features),
    )
    terms = (
        finite_or_null(feature) * F.col(f"weight_{feature}") for feature in features
    )
    sources = {by: sum(terms, F.col("intercept")), "overall": overall_model.predict()}
    return fill_from_first_available(models.attach(df), target, sources).select(
        *df.columns, "filled_from"
    )


def fit_per_group(
    df: DataFrame, target: str, features: Sequence[str], by: str, min_rows: int
) -> DataFrame:
    """Fit intercept and weight_<feature> per group with at least ``min_rows`` and a unique fit.

    Each group is aggregated to its covariances, and the normal equations are solved by Gauss-Jordan
    elimination in column expressions. There is no limit on the number or size of groups.
    """
    columns = [*features, target]
    n_features = len(features)
    covariances = {
        f"c_{i}_{j}": F.covar_pop(columns[i], columns[j])
        for i, j in combinations_with_replacement(range(n_features + 1), 2)
    }
    means = {f"mean_{i}": F.avg(column) for i, column in enumerate(columns)}
    non_constant = {
        f"varies_{i}": F.min(name) < F.max(name) for i, name in enumerate(features)
    }
    system = (
        df.filter(all_finite(columns))
        .groupBy(by)
        .agg(
            F.count("*").alias("n_train"),
            *alias_all(covariances | means | non_constant),
        )
        .filter(F.col("n_train") >= min_rows)
        .withColumns({f"spread_{i}": F.sqrt(f"c_{i}_{i}") for i in range(n_features)})
        .withColumns(
            {
                f"c_{i}_{j}": F.col(f"c_{j}_{i}")
                for i in range(n_features)
                for j in range(i)
            }
        )
    )
    for k in range(n_features):
        # This feature's residual variance given the earlier ones. If zero, all weights become null.
        pivot = F.col(f"c_{k}_{k}")
        # Its rounding error scales with the subtracted terms, which may be far larger.
        terms = (F.abs(f"c_{i}_{k}") * F.col(f"spread_{i}") for i in range(k))
        tol = RANK_TOLERANCE * F.pow(sum(terms, F.col(f"spread_{k}")), 2)
        system = system.withColumn(
            "pivot", F.when(F.col(f"varies_{k}") & (pivot > tol), pivot)
        )
        updates = {}
        for j in range(k + 1, n_features + 1):
            ratio = F.col(f"c_{k}_{j}") / F.col("pivot")
            for i in range(n_features):
                reduced = F.col(f"c_{i}_{j}") - F.col(f"c_{i}_{k}") * ratio
                updates[f"c_{i}_{j}"] = ratio if i == k else reduced
        system = system.withColumns(updates)

    weights = {
        f"weight_{name}": F.col(f"c_{i}_{n_features}")
        for i, name in enumerate(features)
    }
    weighted_sum = sum(
        weight * F.col(f"mean_{i}") for i, weight in enumerate(weights.values())
    )
    intercept = F.col(f"mean_{n_features}") - weighted_sum
    # Avoid filter(): pushdown through the elimination grows the plan exponentially in n_features.
    solution = F.array(F.struct(*alias_all({"intercept": intercept, **weights})))
    return system.select(
        by, "n_train", F.inline(F.when(intercept.isNotNull(), solution))
    )


def leave_one_group_out(
    df: DataFrame, target: str, features: Sequence[str], by: str
) -> DataFrame:
    """Run leave-one-group-out cross-validation in two scans, regardless of the number of groups.

    Returns n_train, n_test, rmse, mae, and baseline_rmse for predicting the training mean. The
    result is empty with fewer than three groups, as each fit would train on a single group.
    """
    columns = [*features, target]
    complete_df = df.filter(all_finite(columns) & F.col(by).isNotNull())
    models = Lookup(_fit_leave_one_group_out(complete_df, columns, by), ["_group"])
    scored_df = models.attach(
        complete_df.select(*dict.fromkeys([by, *columns])), on=[F.col(by)]
    )
    scored_df = scored_df.filter(F.isnotnull("_intercept"))
    terms = (F.col(name) * F.col("_weights")[i] for i, name in enumerate(features))
    predicted = sum(terms, F.col("_intercept"))
    actual = F.col(target)
    return scored_df.groupBy(by, F.col("_n_train").alias("n_train")).agg(
        F.count("*").alias("n_test"),
        rmse(predicted, actual).alias("rmse"),
        mae(predicted, actual).alias("mae"),
        rmse(F.col("_mean"), actual).alias("baseline_rmse"),
    )


def _complete_case_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[Moments, np.ndarray]:
    """Return the moments of rows where all ``columns`` are finite, and each column's scale factor.

    Scale factors are 1 unless the squares overflow, which triggers a rescan with rescaled columns.
    """
    complete_df = df.filter(all_finite(columns))
    scales = np.ones(len(columns))

    def collect_moments(rows: DataFrame) -> Moments:
        return Moments.from_arrow(group_moments(rows, columns).toArrow())

    moments = collect_moments(complete_df)
    if moments.n_rows.item() and not np.isfinite(moments.covariances).all():
        scaled_df, scales = _rescale_columns(complete_df, columns)
        moments = collect_moments(scaled_df)
    return moments, scales


def _rescale_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, np.ndarray]:
    """Rescale ``columns`` so their squares cannot overflow; return the result and scale factors."""
    max_abs = df.agg(*(F.max(F.abs(finite_or_null(name))) for name in columns)).first()
    scales = np.maximum(np.array(max_abs) / _MAX_SAFE_MAGNITUDE, 1)
    scaled = {
        name: F.col(name) / scale for name, scale in zip(columns, scales.tolist())
    }
    return df.withColumns(scaled), scales


def _materialise_group_moments(
    complete_df: DataFrame, columns: Sequence[str], by: str
) -> tuple[DataFrame, int, np.ndarray]:
    """Return per-group moments, group count and scale factors (see ``_complete_case_moments``)."""
    keyed_df = complete_df.withColumn("_group", F.col(by))
    scales = np.ones(len(columns))
    # Spark orders NaN above every number, so these checks also catch NaN.
    unsafe_mean = F.exists("means", lambda mean: F.abs(mean) > _MAX_SAFE_MAGNITUDE)
    unsafe_cov = F.array_max("covariances") > _MAX_SAFE_MAGNITUDE**2

    def materialize_moments(rows: DataFrame) -> tuple[DataFrame, dict]:
        counts = {
            "n_groups": F.count("*"),
            "n_unsafe": F.count_if(unsafe_mean | unsafe_cov),
        }
        return materialize_with_metrics(
            group_moments(rows, columns, F.col("_group")), **counts
        )

    moments_df, metrics = materialize_moments(keyed_df)
    if metrics["n_unsafe"]:
        scaled_df, scales = _rescale_columns(keyed_df, columns)
        moments_df, metrics = materialize_moments(scaled_df)
    return moments_df, metrics["n_groups"], scales


def _fit_leave_one_group_out(
    complete_df: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """For each group, fit the last of ``columns`` on the rows of all other groups.

    The n groups are hashed into about sqrt(n) bins. Only per-bin totals are collected to the
    driver. Each bin's task pools the other bins' totals with the remaining groups in its own bin.
    """
    moments_df, n_groups, scales = _materialise_group_moments(complete_df, columns, by)
    bin_id = F.pmod(F.xxhash64("group"), F.lit(math.isqrt(n_groups) + 1))
    bins = (
        moments_df.filter(F.lit(n_groups >= 3)).withColumn("bin", bin_id).groupBy("bin")
    )

    def pool_bin(rows: pa.Table) -> pa.Table:
        pooled = pa.table(Moments.from_arrow(rows.sort_by("group")).pooled().to_arrow())
        return pooled.append_column("bin", rows["bin"][:1])

    totals = (
        bins.applyInArrow(pool_bin, f"{MOMENT_COLUMNS}, bin bigint")
        .toArrow()
        .sort_by("bin")
    )

    def fit_folds(rows: pa.Table) -> pa.Table:
        rows, is_other = (
            rows.sort_by("group"),
            totals["bin"].to_numpy() != rows["bin"][0].as_py(),
        )
        training = Moments.from_arrow(rows).without_each(
            Moments.from_arrow(totals)[is_other]
        )
        weights, intercepts = zip(
            *(fold.least_squares(fold.means.size - 1) for fold in training)
        )
        return pa.table(
            {
                "_group": rows["group"],
                "_n_train": [fold.n_rows.item() for fold in training],
                "_mean": [fold.means[0, -1] * scales[-1] for fold in training],
                "_intercept": np.array(intercepts) * scales[-1],
                "_weights": list(np.array(weights) * scales[-1] / scales),
            }
        )

    fit_schema = (
        "_n_train bigint, _mean double, _intercept double, _weights array<double>"
    )
    return bins.applyInArrow(
        fit_folds, f"_group {dict(moments_df.dtypes)['group']}, {fit_schema}"
    )
