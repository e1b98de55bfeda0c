"""Outlier detection and removal using interquartile range (IQR) fences."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import is_finite
from gapwright.operators.distribution import Distribution
from gapwright.operators.lookup import Lookup
from gapwright.operators.quantiles import quantiles_from_distribution
from gapwright.storage.workspace import materialize_with_metrics

# Tukey's rule: fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add iqr, lower_fence and upper_fence to a table that has q1 and q3."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    return quartiles.withColumns(
        {"iqr": q3 - q1, "lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def find_outliers(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return rows strictly outside their group's fences, with both fences and side (low or high).

    The quartiles are exact observed values, not interpolated.
    """
    rows = _build_fence_lookup(Distribution(df, column, by)).attach(
        df.filter(is_finite(column))
    )
    side = F.when(F.col(column) < F.col("lower_fence"), "low").otherwise("high")
    return rows.filter(_is_outlier(column)).withColumn("side", side)


def remove_outliers_iteratively(
    df: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Remove each group's outliers, recompute its fences and repeat until no outliers remain.

    Returns one row per group with n_values, n_rounds (iterations that removed values), n_kept,
    min_kept, max_kept and mean_kept. Iterations operate on value counts. They run within a single
    task per group if every group's counts fit in one, and as separate Spark jobs otherwise.
    """
    distribution = Distribution(
        df.withColumn(column, F.col(column).cast("double")), column, by
    )
    unmarked = distribution.counts.withColumn("removed_in", F.lit(0))
    marked = (
        _mark_outliers_per_group
        if distribution.is_narrow
        else _mark_outliers_distributed
    )(unmarked, by)

    is_inlier = F.col("removed_in") == 0
    value = F.when(is_inlier, F.col("value"))
    n_inliers = F.sum(F.when(is_inlier, F.col("n_rows")))
    return marked.groupBy(*by).agg(
        F.sum("n_rows").alias("n_values"),
        F.max("removed_in").alias("n_rounds"),
        n_inliers.alias("n_kept"),
        F.min(value).alias("min_kept"),
        F.max(value).alias("max_kept"),
        (F.sum(value * F.col("n_rows")) / n_inliers).alias("mean_kept"),
    )


def _build_fence_lookup(distribution: Distribution) -> Lookup:
    quartiles = quantiles_from_distribution(
        distribution, {"q1": 0.25, "q3": 0.75}, interpolate=False
    )
    fences = with_fences(quartiles).select(
        *distribution.by, "lower_fence", "upper_fence"
    )
    return Lookup(fences, distribution.by, match_nulls=True)


def _is_outlier(column: str) -> Column:
    return ~F.col(column).between(F.col("lower_fence"), F.col("upper_fence"))


def _mark_outliers_distributed(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Set removed_in to the iteration that removes each value, running Spark jobs per iteration."""
    removed_in = F.col("removed_in")
    for iteration in count(1):
        fences = _build_fence_lookup(
            Distribution(counts.filter(removed_in == 0), "value", by, "n_rows")
        )
        new_removed_in = F.when(
            (removed_in == 0) & _is_outlier("value"), iteration
        ).otherwise(removed_in)
        marked = (
            fences.attach(counts)
            .withColumn("removed_in", new_removed_in)
            .select(*counts.columns)
        )
        counts, metrics = materialize_with_metrics(
            marked, last_removal=F.max(removed_in)
        )
        if metrics["last_removal"] != iteration:
            return counts


def _mark_outliers_per_group(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Set removed_in to the iteration that removes each value, using a grouped Arrow UDF."""

    # Nested so that it is pickled by value and executors do not need to import this package.
    def mark_outliers(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        n_rows = group["n_rows"].to_numpy()
        removed_in = np.zeros(len(values), dtype=np.int32)
        for iteration in count(1):
            cum_counts = np.cumsum(n_rows * (removed_in == 0))
            q1, q3 = values[
                np.searchsorted(
                    cum_counts, [0.25 * cum_counts[-1], 0.75 * cum_counts[-1]]
                )
            ]
            margin = IQR_MULTIPLIER * (q3 - q1)
            is_outlier = (removed_in == 0) & (
                (values < q1 - margin) | (values > q3 + margin)
            )
            if not is_outlier.any():
                return group.drop_columns("removed_in").append_column(
                    "removed_in", [removed_in]
                )
            removed_in[is_outlier] = iteration

    return counts.groupBy(*by).applyInArrow(mark_outliers, counts.schema)
