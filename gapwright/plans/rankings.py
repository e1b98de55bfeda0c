"""Reports on ranks within each ranking and on agreement between the three rankings."""

from collections.abc import Callable, Collection
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwright.functions.missing import count_true, is_finite
from gapwright.operators.correlation import rank_correlations
from gapwright.operators.lookup import Lookup
from gapwright.operators.ranking import (
    RankSpec,
    top_n_cutoffs,
    with_percentiles,
    with_rank_in_small_groups,
    with_ranks,
)
from gapwright.operators.reshape import unpivot_finite_values, alias_all, union_tables
from gapwright.plans.schools import with_school_key
from gapwright.sources.catalog import (
    AWARD_RANKINGS,
    IMPACT_RANKINGS,
    TEACHING_RANKINGS,
    Dataset,
)
from gapwright.sources.datasets import load, load_all
from gapwright.storage.workspace import materialize


class Ranking(NamedTuple):
    """A ranking's source dataset and its school name and score columns."""

    dataset: Dataset
    name: str
    score: str


# The three rankings, in alphabetical order.
RANKINGS = {
    "award": Ranking(AWARD_RANKINGS, "university_name", "total_score"),
    "impact": Ranking(IMPACT_RANKINGS, "institution", "score"),
    "teaching": Ranking(TEACHING_RANKINGS, "university_name", "total_score"),
}
ENTRY_KEY = ("school_key", "year")
TOP_LIST_SIZE = 100


def score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every impact entry by score: overall, in its edition, and in its country and edition."""
    entries = load(spark, data_dir, IMPACT_RANKINGS).select(
        "record_id", "country", "year", "score"
    )
    scored = entries.filter(F.col("year").isNotNull() & is_finite("score"))
    scopes = {"overall_rank": [], "edition_rank": ["year"]}
    ranked = with_ranks(
        scored, {name: RankSpec("score", keys) for name, keys in scopes.items()}
    )
    ranked = with_rank_in_small_groups(
        ranked, "national_rank", RankSpec("score", ["year", "country"])
    )
    national_rank = F.when(F.col("country").isNotNull(), F.col("national_rank"))
    return ranked.withColumn("national_rank", national_rank)


def school_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each school's impact rank and score since its previous edition."""
    scores = best_scores(spark, data_dir, ["impact"]).withColumnRenamed(
        "impact", "score"
    )
    ranked = with_ranks(
        materialize(scores), {"edition_rank": RankSpec("score", ["year"])}
    )
    # Rows are already deduplicated by school and edition, so window partitions stay small.
    school_window = Window.partitionBy("school_key").orderBy("year")
    return ranked.withColumns(
        {
            "previous_year": F.lag("year").over(school_window),
            "places_gained": F.lag("edition_rank").over(school_window)
            - F.col("edition_rank"),
            "score_change": F.col("score") - F.lag("score").over(school_window),
        }
    )


def ranking_rank_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each school's impact and teaching rank, among schools in both rankings that year."""
    rankings = ("impact", "teaching")
    shared = materialize(best_scores(spark, data_dir, rankings).dropna())
    ranked = with_ranks(
        shared, {f"{name}_rank": RankSpec(name, ["year"]) for name in rankings}
    )
    renamed = ranked.withColumnsRenamed({name: f"{name}_score" for name in rankings})
    return renamed.withColumn("rank_gap", F.col("impact_rank") - F.col("teaching_rank"))


def ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate scores and ranks per year for each pair of rankings, over their shared schools."""
    pairs = _to_ranking_pairs(best_scores(spark, data_dir, RANKINGS))
    agreement = rank_correlations(
        pairs, "a", "b", by=["year", "ranking_a", "ranking_b"]
    )
    return agreement.withColumnRenamed("n_pairs", "n_schools")


def ranking_top_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-100 Jaccard overlap per year for each pair of rankings, including ties."""
    scores = materialize(best_scores(spark, data_dir, RANKINGS))
    unpivoted = unpivot_finite_values(scores, RANKINGS, keep=["year"])
    cutoffs = top_n_cutoffs(unpivoted, "value", ["year", "column_name"], TOP_LIST_SIZE)
    cutoff_exprs = {
        f"{ranking}_cutoff": F.max(
            F.when(F.col("column_name") == ranking, F.col("cutoff"))
        )
        for ranking in RANKINGS
    }
    with_cutoffs = Lookup(
        cutoffs.groupBy("year").agg(*alias_all(cutoff_exprs)), ["year"]
    ).attach(scores)
    top_flags = with_cutoffs.withColumns(
        {ranking: F.col(ranking) >= F.col(f"{ranking}_cutoff") for ranking in RANKINGS}
    )
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    n_both = F.col("n_both")
    return (
        _to_ranking_pairs(top_flags.filter(F.greatest(*RANKINGS)))
        .groupBy("year", "ranking_a", "ranking_b")
        .agg(
            F.count_if("a").alias("n_a"),
            F.count_if("b").alias("n_b"),
            F.count_if(F.col("a") & F.col("b")).alias("n_both"),
        )
        .filter((n_a > 0) & (n_b > 0))
        .withColumn("overlap", n_both / (n_a + n_b - n_both))
    )


def consensus_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools listed in at least two rankings in a year by their mean percentile.

    Percentiles make scores on different scales comparable. ``disagreement`` is the difference
    between a school's highest and lowest percentile.
    """
    percentile_specs = {
        f"{ranking}_percentile": RankSpec(ranking, ["year"]) for ranking in RANKINGS
    }
    percentiles = with_percentiles(
        materialize(best_scores(spark, data_dir, RANKINGS)), percentile_specs
    )
    n_rankings = count_true(map(F.isnotnull, percentile_specs))
    combined = percentiles.filter(n_rankings >= 2).select(
        *ENTRY_KEY,
        *percentile_specs,
        n_rankings.alias("n_rankings"),
        (sum(map(F.zeroifnull, percentile_specs)) / n_rankings).alias(
            "mean_percentile"
        ),
        (F.greatest(*percentile_specs) - F.least(*percentile_specs)).alias(
            "disagreement"
        ),
    )
    return with_ranks(
        materialize(combined), {"consensus_rank": RankSpec("mean_percentile", ["year"])}
    )


def best_scores(
    spark: SparkSession,
    data_dir: str,
    rankings: Collection[str],
    add_school_key: Callable[[DataFrame, str], DataFrame] = with_school_key,
) -> DataFrame:
    """Return the highest finite score per school_key and year, with one column per ranking.

    A single aggregation both deduplicates entries and pivots the rankings into columns.
    ``add_school_key`` adds school_key to a ranking's entries, given the school name column.
    """
    tables = load_all(spark, data_dir, (RANKINGS[name].dataset for name in rankings))
    entries = []
    for ranking in rankings:
        dataset, name_col, score_col = RANKINGS[ranking]
        scored = tables[dataset.name].filter(
            F.col("year").isNotNull() & is_finite(score_col)
        )
        scores = {
            other: F.col(score_col) if other == ranking else F.lit(None)
            for other in rankings
        }
        entries.append(
            add_school_key(scored, name_col).select(*ENTRY_KEY, *alias_all(scores))
        )
    max_scores = {ranking: F.max(ranking) for ranking in rankings}
    return union_tables(entries).groupBy(*ENTRY_KEY).agg(*alias_all(max_scores))


def _to_ranking_pairs(scores: DataFrame) -> DataFrame:
    """Explode each school and year into one row per ranking pair, with the values in a and b."""
    pairs = (
        {"ranking_a": F.lit(a), "ranking_b": F.lit(b), "a": F.col(a), "b": F.col(b)}
        for a, b in combinations(RANKINGS, 2)
    )
    return scores.select(
        *ENTRY_KEY, F.inline(F.array(*(F.struct(*alias_all(pair)) for pair in pairs)))
    )
