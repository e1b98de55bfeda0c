"""Exact ranks over groups of any size."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwright.functions.missing import is_finite
from gapwright.operators.distribution import Distribution
from gapwright.operators.lookup import Lookup
from gapwright.session import map_by_key
from gapwright.settings import ROWS_PER_TASK


class RankSpec(NamedTuple):
    """The column to rank in descending order and the columns to partition by."""

    column: str
    within: Sequence[str] = ()


def with_ranks(
    df: DataFrame, specs: Mapping[str, RankSpec], average_ties: bool = False
) -> DataFrame:
    """Add a rank column for each named spec. Rows without a finite value get a null rank.

    A rank is 1 plus the number of higher values or, with ``average_ties``, the mean position of the
    tied rows. Ranks are computed per distinct value and joined back, so the rows are never sorted.
    ``df`` is scanned again for each rank; materialize it first if it is expensive to compute.
    """
    n_tied = F.col("n_rows")
    n_above = F.col("n_total") - F.col("n_below") - n_tied
    return _with_cumulative_positions(
        df, specs, n_above + ((n_tied + 1) / 2 if average_ties else 1)
    )


def with_rank_in_small_groups(df: DataFrame, name: str, spec: RankSpec) -> DataFrame:
    """Add a rank like ``with_ranks``, optimised for mostly small groups with few duplicate values.

    Small groups use a window sort. Skewed groups too large for one task are ranked by value counts.
    """
    column, group_columns = spec
    group_sizes = df.groupBy(*group_columns).agg(F.count("*").alias("_size"))
    is_hot_key = F.col("_size") > ROWS_PER_TASK.of(df.sparkSession)
    hot_keys = Lookup(
        group_sizes.filter(is_hot_key),
        group_columns,
        match_nulls=True,
        n_hot=F.count("*"),
    )
    value = F.when(is_finite(column), F.col(column))
    rank = (
        F.rank()
        .over(Window.partitionBy(*group_columns).orderBy(value.desc()))
        .cast("bigint")
    )
    window_ranks = {name: F.when(value.isNotNull(), rank)}
    if not hot_keys.measured["n_hot"]:
        return df.withColumns(window_ranks)
    joined = hot_keys.attach(df)
    small_groups = joined.filter(F.isnull("_size")).withColumns(window_ranks)
    return small_groups.unionByName(
        with_ranks(joined.filter(is_hot_key), {name: spec})
    ).drop("_size")


def with_percentiles(df: DataFrame, specs: Mapping[str, RankSpec]) -> DataFrame:
    """Like ``with_ranks``, but add the fraction of the group with lower values; ties count half."""
    return _with_cumulative_positions(
        df, specs, (F.col("n_below") + F.col("n_rows") / 2) / F.col("n_total")
    )


def top_n_cutoffs(df: DataFrame, column: str, by: Sequence[str], n: int) -> DataFrame:
    """Return each group's ``cutoff``: the lowest value with a rank of at most ``n``.

    Only the top ``n`` distinct values are needed, and Spark applies that limit within each task.
    """
    window = Window.partitionBy(*by).orderBy(F.desc(column))
    counts = df.dropna(subset=column).groupBy(*by, column).count()
    top_values = counts.withColumn("_no", F.row_number().over(window)).filter(
        F.col("_no") <= n
    )
    cumulative = top_values.withColumn(
        "_n_above", F.sum("count").over(window) - F.col("count")
    )
    return (
        cumulative.filter(F.col("_n_above") < n)
        .groupBy(*by)
        .agg(F.min(column).alias("cutoff"))
    )


def _with_cumulative_positions(
    df: DataFrame, specs: Mapping[str, RankSpec], rank_expr: Column
) -> DataFrame:
    """Evaluate ``rank_expr`` on each spec's cumulative distribution and join it back to ``df``."""
    join_keys = {
        name: [*map(F.col, group_columns), F.col(column)]
        for name, (column, group_columns) in specs.items()
    }

    def build_rank_lookup(name: str) -> Lookup:
        group_aliases = [f"_group{i}" for i in range(len(specs[name].within))]
        distribution = Distribution(
            df.select(*join_keys[name]).toDF(*group_aliases, "value"),
            "value",
            group_aliases,
        )
        value = F.col("value").alias("_value")
        ranks = distribution.cumulative().select(
            *group_aliases, value, rank_expr.alias(name)
        )
        return Lookup(ranks, [*group_aliases, "_value"], match_nulls=True)

    *other_lookups, (last_name, last_lookup) = map_by_key(
        df.sparkSession, build_rank_lookup, specs
    ).items()
    ranked = df
    for name, lookup in other_lookups:
        ranked = lookup.attach_for_reuse(ranked, on=join_keys[name])
    return last_lookup.attach(ranked, on=join_keys[last_name])
