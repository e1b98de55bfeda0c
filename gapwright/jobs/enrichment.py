"""Enrichment jobs that join datasets by country or school."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions.text import has_text, name_key, trim_to_null
from gapwright.operators.keys import build_key_hasher
from gapwright.operators.lookup import Lookup
from gapwright.plans.countries import CountryResolver, with_country_key
from gapwright.plans.identity import school_identity_resolution
from gapwright.plans.rankings import RANKINGS, best_scores
from gapwright.plans.rules import ALL_PAYERS, DEGREE_SERIES, TERTIARY_LEVEL
from gapwright.plans.schools import with_listed_country
from gapwright.sources.catalog import (
    ATTAINMENT,
    AWARD_RANKINGS,
    COUNTRY_ALIASES,
    EXPENDITURE,
    IMPACT_RANKINGS,
    SCHOOL_COUNTRIES,
)
from gapwright.sources.datasets import load
from gapwright.storage.workspace import materialize, output_folder, write_table


def award_rankings_with_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each award ranking entry with the school's most frequent country in the school list.

    ``reports/country_matches`` counts the entries that matched no country or multiple countries.
    """
    entries_df = load(spark, data_dir, AWARD_RANKINGS).select(
        "record_id", "university_name", "year"
    )
    schools_df = load(spark, data_dir, SCHOOL_COUNTRIES).withColumn(
        "country", trim_to_null("country")
    )
    enriched_df = with_listed_country(entries_df, "university_name", schools_df)
    match_counts_df = enriched_df.agg(
        F.count("*").alias("n_entries"),
        F.count_if(F.col("n_countries") == 0).alias("n_without_country"),
        F.count_if(F.col("n_countries") > 1).alias("n_with_several"),
    )
    destination = output_folder(spark, output_dir, "award-countries")
    write_table(match_counts_df, f"{destination}/reports/country_matches")
    return enriched_df


def school_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per school and year with its best score in each of the three rankings.

    Entity resolution merges the different spellings that publishers use for a school, so its
    school_id is consistent across years.
    """
    identities_df = materialize(school_identity_resolution(spark, data_dir))
    # Each school has many entries, so use numeric keys instead of names and IDs to shuffle less data.
    hash_key = build_key_hasher(identities_df, ["spelling", "school_id"])
    keyed_df = identities_df.withColumns(
        {"spelling_key": hash_key("spelling"), "school_key": hash_key("school_id")}
    )
    spelling_lookup = Lookup(
        keyed_df.select("spelling_key", "school_key"), ["spelling_key"]
    )

    def add_school_key(entries_df: DataFrame, column: str) -> DataFrame:
        named_df = entries_df.filter(has_text(column))
        return spelling_lookup.attach(
            named_df.withColumn("spelling_key", hash_key(column))
        )

    scores_df = best_scores(
        spark, data_dir, RANKINGS, add_school_key
    ).withColumnsRenamed({ranking: f"{ranking}_score" for ranking in RANKINGS})
    # Scores are already aggregated to one row per school and year, so this join has no key skew.
    schools_df = keyed_df.select(
        "school_key", "school_id", "school_name", "country_key"
    )
    scorecard_df = (
        schools_df.dropDuplicates(["school_key"])
        .join(scores_df, "school_key")
        .drop("school_key")
    )
    destination = output_folder(spark, output_dir, "school-scorecard")
    return write_table(scorecard_df, f"{destination}/school_scorecard")


def country_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each country's school count, latest score, tertiary spending and degree share.

    Every country in any of the four datasets gets one row, even if it has none of these metrics.
    """
    resolver = CountryResolver(load(spark, data_dir, COUNTRY_ALIASES))
    scorecard_df = _count_schools_by_country(
        resolver, load(spark, data_dir, SCHOOL_COUNTRIES)
    )
    for metrics_df in (
        _get_latest_scores(resolver, load(spark, data_dir, IMPACT_RANKINGS)),
        _mean_tertiary_spending(resolver, load(spark, data_dir, EXPENDITURE)),
        _mean_degree_shares(resolver, load(spark, data_dir, ATTAINMENT)),
    ):
        # All inputs were just grouped by country, so these joins need no additional shuffle.
        scorecard_df = scorecard_df.join(metrics_df, "country_key", "full")
    destination = output_folder(spark, output_dir, "scorecard")
    return write_table(
        scorecard_df.fillna(0, "n_schools"), f"{destination}/country_scorecard"
    )


def _count_schools_by_country(
    resolver: CountryResolver, schools_df: DataFrame
) -> DataFrame:
    resolved_df = resolver.resolve(with_country_key(schools_df, "country"))
    n_schools = F.count_distinct(name_key("school_name")).alias("n_schools")
    return resolved_df.groupBy("country_key").agg(n_schools)


def _get_latest_scores(resolver: CountryResolver, entries_df: DataFrame) -> DataFrame:
    yearly_scores_df = resolver.means(entries_df, "country", ["score"], by=["year"])
    scored_year = F.when(F.col("score").isNotNull(), F.col("year"))
    return yearly_scores_df.groupBy("country_key").agg(
        F.max(scored_year).alias("latest_year"),
        F.max_by("score", scored_year).alias("mean_score"),
    )


def _mean_tertiary_spending(
    resolver: CountryResolver, expenditure: DataFrame
) -> DataFrame:
    level = F.trim("institute_type")
    payer = F.trim("direct_expenditure_type")
    tertiary_spending = F.when(
        (level == TERTIARY_LEVEL) & (payer == ALL_PAYERS), F.col("y2011")
    )
    spending_df = expenditure.withColumn("tertiary_spending", tertiary_spending)
    return resolver.means(spending_df, "country", ["tertiary_spending"])


def _mean_degree_shares(resolver: CountryResolver, attainment: DataFrame) -> DataFrame:
    degree_share = F.when(F.col("series_name") == DEGREE_SERIES, F.col("y2010"))
    shares_df = attainment.withColumn("degree_share", degree_share)
    return resolver.means(shares_df, "country_name", ["degree_share"])
