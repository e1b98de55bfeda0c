"""Country name matching and alias resolution across publishers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwright.functions.missing import finite_or_null
from gapwright.functions.text import has_text, name_key
from gapwright.operators.graph import resolve_pointer_chains
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import alias_all, spread, union_with_label
from gapwright.settings import HOT_KEYS, ROWS_PER_TASK
from gapwright.sources.catalog import (
    ATTAINMENT,
    COUNTRY_ALIASES,
    EXPENDITURE,
    IMPACT_RANKINGS,
    SCHOOL_COUNTRIES,
)
from gapwright.sources.datasets import load, load_all
from gapwright.storage.workspace import materialize

# (dataset, country column) pairs to validate against the school list.
CHECKED_COUNTRY_COLUMNS = (
    (EXPENDITURE, "country"),
    (ATTAINMENT, "country_name"),
    (IMPACT_RANKINGS, "country"),
)

# Shuffling a group's partial aggregates and then its means costs about as much as this many rows.
_ROWS_WORTH_SUMMING = 3


def country_alias_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every alias transitively to its country's current name, and flag cycles."""
    return resolve_alias_chains(load(spark, data_dir, COUNTRY_ALIASES))


def country_name_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which country names match the school list directly, through an alias or not at all."""
    datasets = (dataset for dataset, _ in CHECKED_COUNTRY_COLUMNS)
    tables = load_all(spark, data_dir, (*datasets, SCHOOL_COUNTRIES, COUNTRY_ALIASES))
    reference = with_country_key(tables[SCHOOL_COUNTRIES.name], "country").groupBy(
        "country_key"
    )
    known = Lookup(reference.agg(F.lit(True).alias("is_known")), ["country_key"])
    valid_aliases = known.attach(_alias_pairs(tables[COUNTRY_ALIASES.name])).filter(
        "is_known"
    )
    alias_lookup = valid_aliases.groupBy("alias_key").agg(
        F.min("country_key").alias("via")
    )

    keys_by_dataset = {
        dataset.name: with_country_key(tables[dataset.name], column).select(
            "country_key"
        )
        for dataset, column in CHECKED_COUNTRY_COLUMNS
    }
    grouped = union_with_label(keys_by_dataset, "dataset").groupBy(
        "dataset", "country_key"
    )
    # Aggregation leaves one row per name and dataset, so these joins cannot be skewed.
    names = (
        grouped.agg(F.count("*").alias("n_rows"))
        .join(known.table, "country_key", "left")
        .join(
            alias_lookup.withColumnRenamed("alias_key", "country_key"),
            "country_key",
            "left",
        )
    )
    is_known = F.col("is_known")
    alias_target = F.col("via")
    status = (
        F.when(is_known, "direct")
        .when(alias_target.isNotNull(), "alias")
        .otherwise("unmatched")
    )
    return names.select(
        "dataset",
        "country_key",
        "n_rows",
        status.alias("status"),
        F.when(is_known, F.col("country_key"))
        .otherwise(alias_target)
        .alias("matched_country"),
    )


def with_country_key(df: DataFrame, column: str) -> DataFrame:
    """Keep rows with a non-blank country name in ``column`` and add its normalised country_key."""
    return df.filter(has_text(column)).withColumn("country_key", name_key(column))


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Return the final country_key and n_steps per alias_key, or flag a cycle in ``loops``."""
    closure = resolve_pointer_chains(
        alias_targets(aliases, keep_self=False).toDF("node", "target")
    )
    return closure.withColumnsRenamed({"node": "alias_key", "final": "country_key"})


def alias_targets(aliases: DataFrame, keep_self: bool = True) -> DataFrame:
    """Return one target per alias_key, the smallest if the hand-maintained list has several."""
    pairs = _alias_pairs(aliases)
    if not keep_self:
        pairs = pairs.filter(F.col("alias_key") != F.col("country_key"))
    return pairs.groupBy("alias_key").agg(F.min("country_key").alias("target"))


def _alias_pairs(aliases: DataFrame) -> DataFrame:
    valid_aliases = with_country_key(aliases.filter(has_text("alias_name")), "country")
    return valid_aliases.select(
        name_key("alias_name").alias("alias_key"), "country_key"
    )


class CountryResolver:
    """Standardises country_key across datasets using single-hop alias resolution."""

    def __init__(self, aliases: DataFrame):
        self._targets = Lookup(alias_targets(aliases), ["alias_key"])

    def resolve(self, df: DataFrame) -> DataFrame:
        """Replace aliases in the country_key column with their targets."""
        joined = self._targets.attach(df, on=[F.col("country_key")])
        return joined.withColumn(
            "country_key", F.coalesce("target", "country_key")
        ).drop("target")

    def means(
        self,
        df: DataFrame,
        country: str,
        columns: Sequence[str],
        by: Sequence[str] = (),
        count_as: str | None = None,
        gather: bool = False,
    ) -> DataFrame:
        """Average each column's finite values per country_key and ``by``; null if there are none.

        Means are clamped to the range of their inputs, so equal values average to exactly that
        value. ``count_as`` names an optional row count column.

        If the alias table is too large to broadcast, rows are pre-aggregated by unresolved name,
        so that only the partial aggregates are shuffled for the join.

        Use ``gather`` for tables with about one row per group, where partial aggregates would be
        larger than the input. It partitions the result by country, so a downstream join needs no
        further shuffle.
        """
        if gather:
            values = alias_all({column: finite_or_null(column) for column in columns})
            rows = self.resolve(
                with_country_key(df, country).select("country_key", *by, *values)
            )
            rows = rows if self._targets.is_small else materialize(rows)
            means = _skew_aware_means(rows, columns, by)
            return (
                means.withColumnRenamed("_n", count_as)
                if count_as
                else means.drop("_n")
            )

        partials = {"_n_rows": F.lit(1)}
        aggs = {"_n_rows": F.sum("_n_rows")}
        results = {count_as: aggs["_n_rows"]} if count_as else {}
        for column in columns:
            value = finite_or_null(column)
            names = [f"_{stat}_{column}" for stat in ("sum", "n", "min", "max")]
            partials |= zip(names, (value, value.isNotNull().cast("int"), value, value))
            aggs |= {
                name: f(name) for name, f in zip(names, (F.sum, F.sum, F.min, F.max))
            }
            total, count, low, high = map(aggs.get, names)
            results[column] = F.least(F.greatest(F.try_divide(total, count), low), high)

        rows = with_country_key(df, country).select(
            "country_key", *by, *alias_all(partials)
        )
        if not self._targets.is_small:
            rows = rows.groupBy("country_key", *by).agg(*alias_all(aggs))
        return self.resolve(rows).groupBy("country_key", *by).agg(*alias_all(results))


def _skew_aware_means(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the row count (_n) and means per country_key and ``by`` with one shuffle by country.

    Skewed countries are aggregated before the shuffle, so no task receives all rows of a hot key.
    """
    key = ["country_key", *by]
    rows = rows.withColumn("_n", F.lit(1))

    def build_aggs(
        apply_window: Callable[[Column], Column] = lambda agg: agg,
    ) -> list[Column]:
        results = {"_n": apply_window(F.sum("_n"))}
        for column in columns:
            mean, low, high = (
                apply_window(agg_fn(column)) for agg_fn in (F.avg, F.min, F.max)
            )
            results[column] = F.least(F.greatest(mean, low), high)
        return alias_all(results)

    skewed_keys = _find_skewed_countries(rows, by)
    if skewed_keys is None:
        return rows.groupBy(*key).agg(*build_aggs())
    if skewed_keys:
        is_skewed = F.col("country_key").isin(skewed_keys)
        pre_aggregated = rows.filter(is_skewed).groupBy(*key).agg(*build_aggs())
        rows = rows.filter(~is_skewed).unionByName(pre_aggregated)

    # A window shares its sort with the join and buffers one group; groupBy would buffer them all.
    window = Window.partitionBy(*key).orderBy("_n")
    frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    means = spread(rows, ["country_key"]).select(
        *key,
        *build_aggs(lambda agg: agg.over(frame)),
        F.row_number().over(window).alias("_place"),
    )
    return means.filter(F.col("_place") == 1).drop("_place")


def _find_skewed_countries(rows: DataFrame, by: Sequence[str]) -> list[str] | None:
    """Return countries with many rows per ``by`` group, or more rows than the per-task limit.

    Returns None if there are too many to collect, or if any country's group count alone exceeds
    the per-task limit.
    """
    max_keys = HOT_KEYS.of(rows.sparkSession)
    max_rows = ROWS_PER_TASK.of(rows.sparkSession)
    # The estimate only selects the strategy, so a small, low-precision sketch is enough.
    n_groups = F.approx_count_distinct(F.xxhash64("country_key", *by), rsd=0.2).alias(
        "n_groups"
    )
    sizes = rows.groupBy("country_key").agg(F.count("*").alias("n_rows"), n_groups)
    threshold = F.least(_ROWS_WORTH_SUMMING * F.col("n_groups"), F.lit(max_rows))
    skewed = sizes.filter(F.col("n_rows") > threshold).take(max_keys + 1)
    if len(skewed) > max_keys or any(country.n_groups > max_rows for country in skewed):
        return None
    return [country.country_key for country in skewed]
