"""Sufficient statistics for regression and correlation: counts, means and covariances.

Each group is centred on its own means, and groups are merged without catastrophic cancellation.
Results are therefore independent of row order and of rows outside the merged groups.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import finite_or_null
from gapwright.session import register_module_by_value

register_module_by_value(__name__)

MOMENT_COLUMNS = "n_rows bigint, means array<double>, covariances array<double>"

# Eigenvalues of the feature correlation matrix below this threshold are treated as rounding error.
RANK_TOLERANCE = 1e-13
# A standard deviation below this fraction of the mean is also treated as rounding error.
_SPREAD_TOLERANCE = 1e-14


def column_pairs(n_columns: int) -> list[tuple[int, int]]:
    """Return the pair of column indices for each entry of ``covariances``, in order."""
    return list(combinations_with_replacement(range(n_columns), 2))


def group_moments(
    df: DataFrame, columns: Sequence[str], group: Column | None = None
) -> DataFrame:
    """Compute ``MOMENT_COLUMNS`` for the whole table or per ``group``. Missing values count as 0.

    For a constant column, the mean is exactly its value and the variance is exactly 0.

    An aggregation over all column pairs is too wide for Spark's code generation. Instead, each
    column is exploded into its own row and paired with the next half of a circular column array.
    """
    keys = [] if group is None else ["group"]
    n_columns = len(columns)
    n_offsets = n_columns // 2 + 1
    values = F.array(
        *(F.zeroifnull(finite_or_null(column)) for column in columns)
    ).alias("ring")
    rows = df.select(*(group.alias(key) for key in keys), values)
    covar_aggs = ", ".join(
        f"covar_pop(x, ring[(place + {offset}) % {n_columns}])"
        for offset in range(n_offsets)
    )
    exploded = rows.select("*", F.posexplode("ring").alias("place", "x"))
    column_stats = exploded.groupBy(*keys, "place").agg(
        F.count("*").alias("n_rows"),
        F.expr("least(greatest(avg(x), min(x)), max(x))").alias("mean"),
        F.expr(f"array({covar_aggs})").alias("onward"),
    )
    group_stats = column_stats.groupBy(*keys).agg(
        F.zeroifnull(F.max("n_rows")).alias("n_rows"),
        F.sort_array(F.collect_list(F.struct("place", "mean", "onward"))).alias("ring"),
    )

    def covariance_expr(i: int, j: int) -> str:
        index, offset = (i, j - i) if j - i < n_offsets else (j, n_columns + i - j)
        return f"get(ring, {index}).onward[{offset}]"

    means = ", ".join(f"get(ring, {index}).mean" for index in range(n_columns))
    covariances = ", ".join(starmap(covariance_expr, column_pairs(n_columns)))
    return group_stats.selectExpr(
        *keys,
        "n_rows",
        f"array({means}) AS means",
        f"array({covariances}) AS covariances",
    )


@dataclass(frozen=True)
class Moments:
    """Row counts, mean vectors and covariance matrices, indexed by group along the first axis."""

    n_rows: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.Table | pa.RecordBatch) -> "Moments":
        """Build moments from Arrow data containing at least one row of ``MOMENT_COLUMNS``."""
        means, upper_triangle = (
            np.asarray(pc.list_flatten(rows[name])).reshape(len(rows), -1)
            for name in ("means", "covariances")
        )
        row_idx, col_idx = np.triu_indices(means.shape[1])
        covariances = np.empty((*means.shape, means.shape[1]))
        covariances[:, row_idx, col_idx] = covariances[:, col_idx, row_idx] = (
            upper_triangle
        )
        return cls(np.asarray(rows["n_rows"]), means, covariances)

    def to_arrow(self) -> pa.RecordBatch:
        """Convert to a record batch with one row of ``MOMENT_COLUMNS`` per group."""
        upper_triangle = self.covariances[:, *np.triu_indices(self.means.shape[1])]
        arrays = [self.n_rows, self.means.tolist(), upper_triangle.tolist()]
        return pa.record_batch(arrays, names=["n_rows", "means", "covariances"])

    def __getitem__(self, groups: slice | np.ndarray) -> "Moments":
        return Moments(
            self.n_rows[groups], self.means[groups], self.covariances[groups]
        )

    def pooled(self, *others: "Moments") -> "Moments":
        """Merge these groups and those of ``others`` into a single group."""
        n_rows, means, covariances = (
            np.concatenate([getattr(moments, field) for moments in (self, *others)])
            for field in ("n_rows", "means", "covariances")
        )
        weights = n_rows / max(n_rows.sum(), 1)
        # Centre on the largest group's mean so that identical means pool without rounding error.
        origin = means[n_rows.argmax()] if len(means) else 0
        mean = origin + weights @ (means - origin)
        between_group_cov = ((means - mean).T * weights) @ (means - mean)
        covariance = np.tensordot(weights, covariances, axes=1) + between_group_cov
        return Moments(n_rows.sum(keepdims=True), mean[None], covariance[None])

    def without_each(self, *others: "Moments") -> list["Moments"]:
        """Compute leave-one-group-out moments, each pooled with ``others``, in linear time."""
        groups = [self[i : i + 1] for i in range(len(self.n_rows))]
        prefixes = [self[:0].pooled(*others)]
        suffixes = [self[:0]]
        for left_group, right_group in zip(groups[:-1], reversed(groups[1:])):
            prefixes.append(prefixes[-1].pooled(left_group))
            suffixes.append(suffixes[-1].pooled(right_group))
        return [
            prefix.pooled(suffix)
            for prefix, suffix in zip(prefixes, reversed(suffixes))
        ]

    def least_squares(self, target: int) -> tuple[np.ndarray, float]:
        """Fit ordinary least squares for a single group and return the weights and intercept.

        The ``target`` column has weight 0. If the fit is not unique, return the solution whose
        standardised weights have minimum norm. All results are NaN if a variance has overflowed.
        """
        (means,), (covariance,) = self.means, self.covariances
        if not np.isfinite(covariance).all():
            return np.full(len(means), np.nan), np.nan
        stddevs = np.sqrt(np.abs(np.diag(covariance)))
        active = (stddevs > _SPREAD_TOLERANCE * np.abs(means)) & (
            np.arange(len(means)) != target
        )
        correlations = (
            covariance[np.ix_(active, active)] / stddevs[active] / stddevs[active, None]
        )
        eigenvalues, eigenvectors = np.linalg.eigh(correlations)
        nonzero = eigenvalues > RANK_TOLERANCE
        pseudoinverse = (
            eigenvectors[:, nonzero] / eigenvalues[nonzero] @ eigenvectors[:, nonzero].T
        )
        weights = np.zeros(len(means))
        weights[active] = (
            pseudoinverse
            @ (covariance[active, target] / stddevs[active])
            / stddevs[active]
        )
        return weights, float(means[target] - weights @ means)
