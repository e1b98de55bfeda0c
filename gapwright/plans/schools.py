"""School matching across publishers that spell names inconsistently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions.missing import all_finite
from gapwright.functions.text import has_text, name_key
from gapwright.operators.frequency import modes, mode_aggregates
from gapwright.operators.graph import assign_node_ids, with_connected_components
from gapwright.operators.lookup import Lookup
from gapwright.operators.peers import nearest_peers
from gapwright.operators.reshape import union_tables
from gapwright.operators.spelling import nearest_names, one_edit_edges
from gapwright.sources.catalog import (
    AWARD_RANKINGS,
    IMPACT_RANKINGS,
    SCHOOL_COUNTRIES,
    SCHOOL_PROFILES,
    TEACHING_RANKINGS,
)
from gapwright.sources.datasets import load, load_all
from gapwright.storage.workspace import materialize

# The three rankings and the school list, each paired with its school name column.
SCHOOL_NAME_COLUMNS = (
    (IMPACT_RANKINGS, "institution"),
    (AWARD_RANKINGS, "university_name"),
    (TEACHING_RANKINGS, "university_name"),
    (SCHOOL_COUNTRIES, "school_name"),
)

PEER_SCORES = ("scores_teaching", "scores_research", "scores_citations")
N_PEERS = 5


def unmatched_school_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a school-list name within two edits for each unmatched award-ranking school."""
    ranked = with_school_key(load(spark, data_dir, AWARD_RANKINGS), "university_name")
    listed = with_school_key(load(spark, data_dir, SCHOOL_COUNTRIES), "school_name")
    mentions = union_tables(
        df.select(
            F.col("school_key").alias("name"), F.lit(is_listed).alias("is_listed")
        )
        for df, is_listed in ((ranked, False), (listed, True))
    )
    names = materialize(
        mentions.groupBy("name").agg(
            F.bool_or("is_listed").alias("is_listed"), F.count("*").alias("n_entries")
        )
    )
    unmatched = names.filter(~F.col("is_listed"))
    matches = nearest_names(unmatched, names.filter("is_listed"))
    suggestions = unmatched.drop("is_listed").join(matches, "name", "left")
    return suggestions.withColumnsRenamed(
        {"name": "school_key", "nearest": "suggestion"}
    )


def school_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings connected by single edits and label each cluster with its most used name."""
    tables = load_all(spark, data_dir, (dataset for dataset, _ in SCHOOL_NAME_COLUMNS))
    mentions = union_tables(
        with_school_key(tables[dataset.name], column).select("school_key")
        for dataset, column in SCHOOL_NAME_COLUMNS
    )
    counts = mentions.groupBy(F.col("school_key").alias("name")).agg(
        F.count("*").alias("n_rows")
    )
    names = assign_node_ids(counts)
    clustered = with_connected_components(names, one_edit_edges(names))
    main_name, _ = mode_aggregates("name", "n_rows")
    cluster_stats = clustered.groupBy("component").agg(
        main_name.alias("main_name"), F.count("*").alias("n_spellings")
    )
    enriched = Lookup(cluster_stats, ["component"]).attach(clustered)
    return enriched.select(
        F.col("name").alias("school_key"), "n_rows", "main_name", "n_spellings"
    )


def school_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each school's five nearest neighbors by teaching, research and citation scores."""
    profiles = load(spark, data_dir, SCHOOL_PROFILES).filter(all_finite(PEER_SCORES))
    by_school = with_school_key(profiles, "university_name").groupBy("school_key")
    max_scores = by_school.agg(*(F.max(score).alias(score) for score in PEER_SCORES))
    return nearest_peers(max_scores, "school_key", PEER_SCORES, N_PEERS)


def with_school_key(df: DataFrame, column: str) -> DataFrame:
    """Add a school_key derived from ``column``, dropping rows where the name is null or blank."""
    return df.filter(has_text(column)).withColumn("school_key", name_key(column))


def with_listed_country(
    entries: DataFrame, column: str, school_list: DataFrame
) -> DataFrame:
    """Add the most frequent country in ``school_list`` for the school named in ``column``.

    n_countries is the number of distinct countries listed for it. No rows are dropped or duplicated.
    """
    country_modes = modes(
        with_school_key(school_list, "school_name"), "country", by=["school_key"]
    )
    school_countries = country_modes.select(
        "school_key",
        F.col("mode").alias("country"),
        F.col("n_choices").alias("n_countries"),
    )
    enriched = Lookup(school_countries, ["school_key"]).attach(
        entries, on=[name_key(column)]
    )
    return enriched.fillna(0, "n_countries")
