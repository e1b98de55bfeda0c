"""Pearson and Spearman correlation, and simple linear regression of one column on another."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwright.functions.missing import all_finite, all_of, finite_mask
from gapwright.functions.sql import constant_array
from gapwright.operators.moments import column_pairs, group_moments
from gapwright.operators.ranking import RankSpec, with_ranks
from gapwright.operators.reshape import alias_all
from gapwright.storage.workspace import materialize, create_literal_df

# The relative rounding error each addition can introduce into a mean, and bounds on the number of
# additions to allow for: a small baseline, up to as many as a single task performs.
_ROUNDING_ERROR_PER_TERM = 2.0**-53
_FEWEST_TERMS, _MOST_TERMS = 100, 10**8


def varies(value: Column, n_terms: Column | None = None) -> Column:
    """Return an aggregate testing if means of ``n_terms`` values differ beyond rounding error."""
    capped_terms = (
        F.lit(0) if n_terms is None else F.least(F.max(n_terms), F.lit(_MOST_TERMS))
    )
    tolerance = _ROUNDING_ERROR_PER_TERM * (_FEWEST_TERMS + capped_terms)
    return F.max(value) - F.min(value) > tolerance * F.abs(F.max(value))


def correlate(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), n_terms: Sequence[str] = ()
) -> DataFrame:
    """Compute n_pairs, correlation, and the slope and intercept of ``y`` on ``x`` per group.

    Uses only rows where both are finite. A statistic is null if a constant column makes it
    undefined. If ``x`` and ``y`` are means, ``n_terms`` names the columns with their sample sizes.
    """
    both_finite = all_finite([x, y])
    paired_cols = alias_all({name: F.when(both_finite, F.col(name)) for name in (x, y)})
    aggregates = _regression_aggregates(x, y, *map(F.col, n_terms))
    return (
        df.select(*by, *paired_cols, *n_terms).groupBy(*by).agg(*alias_all(aggregates))
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute n_pairs and correlation for each column pair, over the rows where both are finite.

    Rows are aggregated to moments per missingness pattern. Each pair then pools the patterns in
    which both of its columns are observed.
    """
    names = sorted(columns)
    pair_keys = ["column_a", "column_b"]
    # A null placeholder pattern adds no data, but ensures every pair appears even for empty input.
    placeholder_df = create_literal_df(df.sparkSession, [[None]], "group string")
    patterns_df = group_moments(df, names, finite_mask(names)).unionByName(
        placeholder_df, True
    )
    has_both = all_of(
        F.substr("group", F.col(side) + 1, F.lit(1)) == "1" for side in "ab"
    )
    pairs_df = patterns_df.select("*", F.inline(_column_pair_structs(names))).select(
        *pair_keys,
        F.when(has_both, F.col("n_rows")).alias("n"),
        *(F.when(has_both, F.get("means", side)).alias(side) for side in "ab"),
        *(F.get("covariances", sides).alias(sides) for sides in ("aa", "ab", "bb")),
    )
    n = F.col("n")
    pair_window = Window.partitionBy(*pair_keys)

    def demean(side: str) -> Column:
        mean = F.sum(n * F.col(side)).over(pair_window) / F.sum(n).over(pair_window)
        low = F.min(side).over(pair_window)
        high = F.max(side).over(pair_window)
        return F.col(side) - F.least(F.greatest(mean, low), high)

    aa, ab, bb = (
        F.sum(n * (F.col(x + y) + F.col(x) * F.col(y))) for x, y in ("aa", "ab", "bb")
    )
    centred_df = pairs_df.withColumns({side: demean(side) for side in "ab"})
    return centred_df.groupBy(*pair_keys).agg(
        F.zeroifnull(F.sum(n)).alias("n_pairs"),
        F.try_divide(ab, F.sqrt(aa) * F.sqrt(bb)).alias("correlation"),
    )


def rank_correlations(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Compute n_pairs and the pearson and spearman correlations of the finite pairs per group.

    Tied values receive their average rank.
    """
    pairs_df = materialize(df.filter(all_finite([x, y])).select(*by, x, y))
    ranked_df = with_ranks(
        pairs_df,
        {"_x_rank": RankSpec(x, by), "_y_rank": RankSpec(y, by)},
        average_ties=True,
    )
    return ranked_df.groupBy(*by).agg(
        F.count("*").alias("n_pairs"),
        _regression_aggregates(x, y)["correlation"].alias("pearson"),
        _regression_aggregates("_x_rank", "_y_rank")["correlation"].alias("spearman"),
    )


def _column_pair_structs(names: Sequence[str]) -> Column:
    """Build a struct per column pair with its names, indices (a, b) and covariance indices."""
    index_by_pair = {pair: index for index, pair in enumerate(column_pairs(len(names)))}
    pairs = []
    for a, b in combinations(range(len(names)), 2):
        cov_indices = map(index_by_pair.get, combinations_with_replacement((a, b), 2))
        pair_fields = {"column_a": names[a], "column_b": names[b], "a": a, "b": b}
        pairs.append(pair_fields | dict(zip(("aa", "ab", "bb"), cov_indices)))
    schema = (
        "column_a: string, column_b: string, a: int, b: int, aa: int, ab: int, bb: int"
    )
    return constant_array(pairs, f"struct<{schema}>")


def _regression_aggregates(
    x_column: str,
    y_column: str,
    x_terms: Column | None = None,
    y_terms: Column | None = None,
) -> dict[str, Column]:
    # Built from covariances because Spark's corr() raises on a constant column in ANSI mode.
    x = F.col(x_column).cast("double")
    y = F.col(y_column).cast("double")
    covariance = F.when(varies(x, x_terms), F.covar_pop(x, y))
    slope = F.try_divide(covariance, F.var_pop(x))
    stddev_product = F.sqrt(F.var_pop(x)) * F.sqrt(F.var_pop(y))
    return {
        "n_pairs": F.count(x),
        "correlation": F.when(
            varies(y, y_terms), F.try_divide(covariance, stddev_product)
        ),
        "slope": slope,
        "intercept": F.avg(y) - slope * F.avg(x),
    }
