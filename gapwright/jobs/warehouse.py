"""Load the three rankings into one fact table with school and country dimensions for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.errors import RowCountMismatchError
from gapwright.functions.missing import finite_or_null
from gapwright.functions.text import has_text, name_key
from gapwright.operators.reshape import union_with_label
from gapwright.plans.rankings import RANKINGS
from gapwright.plans.schools import with_listed_country, with_school_key
from gapwright.sources.catalog import SCHOOL_COUNTRIES
from gapwright.sources.datasets import load_all
from gapwright.storage.workspace import (
    materialize,
    materialize_with_metrics,
    output_folder,
    write_tables,
)

_ENTRY_COLUMNS = ("school", "year", "score")

# Maps each summary grain to its grouping columns, in the order of Spark's grouping IDs.
GRAINS = {
    "country_year": ("country_key", "year"),
    "country": ("country_key",),
    "year": ("year",),
    "all": (),
}


def ranking_warehouse_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rankings into ``warehouse/`` and return its summary by country and year.

    A fact is a ranking's best score for a school and year. Entries without a school or a year go to
    ``quarantine/ranking_entries``. Nothing is written unless every fact matches exactly one school.
    """
    rankings = RANKINGS.values()
    tables = load_all(
        spark, data_dir, (SCHOOL_COUNTRIES, *(ranking.dataset for ranking in rankings))
    )
    ranking_dfs = {
        dataset.name: tables[dataset.name]
        .select(name_col, "year", score_col)
        .toDF(*_ENTRY_COLUMNS)
        for dataset, name_col, score_col in rankings
    }
    entries_df = union_with_label(ranking_dfs, "ranking")
    reject_reason = F.when(
        has_text("school"), F.when(F.isnull("year"), "no_year")
    ).otherwise("no_school")
    keyed_df = with_school_key(entries_df.dropna(subset="year"), "school")
    best_scores_df = keyed_df.groupBy("ranking", "school_key", "year").agg(
        F.max(finite_or_null("score")).alias("score")
    )
    facts_df, fact_metrics = materialize_with_metrics(
        best_scores_df, n_facts=F.count("*")
    )

    country_lookup_df = tables[SCHOOL_COUNTRIES.name].withColumn(
        "country", name_key("country")
    )
    school_countries_df = with_listed_country(
        facts_df.select("school_key").distinct(), "school_key", country_lookup_df
    )
    schools_df = materialize(
        school_countries_df.select("school_key", F.col("country").alias("country_key"))
    )
    # Each school now has one row per ranking and year, so this join has no skewed keys.
    joined_df, join_metrics = materialize_with_metrics(
        facts_df.join(schools_df, "school_key"), n_facts=F.count("*")
    )
    if join_metrics != fact_metrics:
        raise RowCountMismatchError(
            f"{fact_metrics['n_facts']} facts found {join_metrics['n_facts']} schools"
        )

    countries_df = (
        schools_df.dropna().groupBy("country_key").agg(F.count("*").alias("n_schools"))
    )
    outputs = {
        "warehouse/schools": schools_df,
        "warehouse/countries": countries_df,
        "warehouse/facts": joined_df,
        "warehouse/summary": _summarise_facts(joined_df),
        "quarantine/ranking_entries": entries_df.withColumn(
            "reason", reject_reason
        ).dropna(subset="reason"),
    }
    return write_tables(outputs, output_folder(spark, output_dir, "warehouse"))[
        "warehouse/summary"
    ]


def _summarise_facts(facts_df: DataFrame) -> DataFrame:
    grouping_sets = [["ranking", *columns] for columns in GRAINS.values()]
    summary_df = facts_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
        F.count("*").alias("n_facts"),
        F.count("score").alias("n_scored"),
        F.count_distinct("school_key").alias("n_schools"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("best_score"),
    )
    return summary_df.select(
        "ranking", "grain", *summary_df.drop("ranking", "grain").columns
    )
