"""Frequency reports: distinct values, value counts and modes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions.text import has_text, name_key
from gapwright.operators.frequency import (
    distinct_counts,
    estimate_distinct_counts,
    modes,
    tied_modes,
    value_counts,
)
from gapwright.sources.catalog import (
    IMPACT_RANKINGS,
    SCHOOL_PROFILES,
    TEACHING_RANKINGS,
)
from gapwright.sources.datasets import load


def broad_impact_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct broad_impact values, including null."""
    return load(spark, data_dir, IMPACT_RANKINGS).select("broad_impact").distinct()


def distinct_counts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values of each published column of the impact ranking, including null."""
    entries = load(spark, data_dir, IMPACT_RANKINGS)
    return distinct_counts(entries, IMPACT_RANKINGS.published_columns)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct school, country and broad_impact counts per edition and overall."""
    edition = F.coalesce(F.col("year").cast("string"), F.lit("unknown"))
    entries = load(spark, data_dir, IMPACT_RANKINGS).withColumn("edition", edition)
    count_columns = {
        "n_institutions": "institution",
        "n_countries": "country",
        "n_broad_impacts": "broad_impact",
    }
    return estimate_distinct_counts(
        entries, count_columns, by="edition", total_label="all"
    )


def ratio_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the raw gender ratio values in the teaching ranking."""
    return value_counts(load(spark, data_dir, TEACHING_RANKINGS), "female_male_ratio")


def column_modes_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the modes of each string column of the school profiles, including ties."""
    string_columns = [
        name
        for name, data_type in SCHOOL_PROFILES.types.items()
        if data_type == "string"
    ]
    return tied_modes(load(spark, data_dir, SCHOOL_PROFILES), string_columns)


def ratio_mode_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common gender ratio per country and edition, with its frequency."""
    entries = load(spark, data_dir, TEACHING_RANKINGS)
    ratio_modes = modes(entries, "female_male_ratio", by=["country", "year"])
    return ratio_modes.withColumnRenamed("mode", "mode_ratio").drop("n_choices")


def subject_offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schools and countries that offer each subject named in the profiles."""
    profiles = load(spark, data_dir, SCHOOL_PROFILES).select(
        name_key("university_name").alias("school"),
        name_key("country").alias("country"),
        F.split("subjects_offered", ",").alias("subjects"),
    )
    school_subjects = profiles.dropna(subset="school").withColumn(
        "subject", F.explode("subjects")
    )
    return (
        school_subjects.filter(has_text("subject"))
        .groupBy(name_key("subject").alias("subject"))
        .agg(
            F.count_distinct("school").alias("n_schools"),
            F.count_distinct("country").alias("n_countries"),
        )
    )
