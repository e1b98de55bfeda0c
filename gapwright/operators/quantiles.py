"""Sketch-based approximate quantiles and distributed exact quantiles."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import is_finite
from gapwright.operators.distribution import Distribution
from gapwright.operators.reshape import alias_all

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Use a higher accuracy than requested to allow for the error introduced by merging sketches.
_SKETCH_MARGIN = 2


def approximate_quartiles(column: str, rank_error: float) -> dict[str, Column]:
    """Build q1, median and q3 aggregates from one sketch; each returns an observed value."""
    accuracy = math.ceil(_SKETCH_MARGIN / rank_error)
    quartiles = F.percentile_approx(
        F.col(column).cast("double"), list(QUARTILES.values()), accuracy
    )
    return {name: quartiles[i] for i, name in enumerate(QUARTILES)}


def estimate_quartiles(
    df: DataFrame, column: str, by: Sequence[str] = (), rank_error: float = 0.01
) -> DataFrame:
    """Return the exact n_values and approximate quartiles of each group's finite values."""
    aggregates = {"n_values": F.count("*"), **approximate_quartiles(column, rank_error)}
    return df.filter(is_finite(column)).groupBy(*by).agg(*alias_all(aggregates))


def exact_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    probabilities: Mapping[str, float] = QUARTILES,
    interpolate: bool = True,
) -> DataFrame:
    """Return n_values and the exact named quantiles of each group's finite values.

    The quantile for probability ``p`` is interpolated at zero-based position ``p * (n - 1)``. If
    ``interpolate`` is false, it is the value at one-based position ``ceil(p * n)``. Unlike Spark's
    ``percentile``, this never holds an unbounded number of values in one task.
    """
    group_aliases = [f"_group{i}" for i in range(len(by))]
    distribution = Distribution(
        df.select(*by, column).toDF(*group_aliases, "value"), "value", group_aliases
    )
    return quantiles_from_distribution(distribution, probabilities, interpolate).toDF(
        *by, "n_values", *probabilities
    )


def quantiles_from_distribution(
    distribution: Distribution,
    probabilities: Mapping[str, float] = QUARTILES,
    interpolate: bool = True,
) -> DataFrame:
    """Compute ``exact_quantiles`` from precomputed value counts."""
    n_total = F.col("n_total")
    cumulative_count = F.col("n_below") + F.col("n_rows")
    value = F.col("value").cast("double")

    def value_at(position: Column) -> Column:
        return F.min(F.when(cumulative_count > position, value))

    def quantile(probability: float) -> Column:
        if not interpolate:
            return value_at(F.ceil(probability * n_total) - 1)
        position = probability * (n_total - 1)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    quantiles = {
        name: quantile(probability) for name, probability in probabilities.items()
    }
    groups = distribution.cumulative().groupBy(*distribution.by)
    return groups.agg(
        F.zeroifnull(F.max(n_total)).alias("n_values"), *alias_all(quantiles)
    )
