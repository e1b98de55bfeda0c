"""Reports on spending, attainment and research trends over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwright.functions.missing import finite_or_null
from gapwright.functions.text import name_key
from gapwright.operators.fill import fill_with_mean
from gapwright.operators.series import trend_slopes, yearly_changes
from gapwright.plans.countries import with_country_key
from gapwright.plans.rules import validate_award_entries
from gapwright.plans.schools import with_listed_country
from gapwright.sources.catalog import (
    ATTAINMENT,
    ATTAINMENT_YEARS,
    AWARD_RANKINGS,
    EXPENDITURE,
    EXPENDITURE_KEY,
    EXPENDITURE_YEARS,
    SCHOOL_COUNTRIES,
)
from gapwright.sources.datasets import load


def expenditure_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """List expenditure by year, with the change since each row's previous reported year."""
    expenditure = load(spark, data_dir, EXPENDITURE)
    changes = yearly_changes(
        expenditure, EXPENDITURE_YEARS, keep=["record_id", *EXPENDITURE_KEY]
    )
    return changes.withColumnsRenamed({"value": "amount", "change": "amount_change"})


def attainment_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-run yearly growth of every country's attainment series."""
    attainment = load(spark, data_dir, ATTAINMENT).filter(
        F.col("series_name").isNotNull()
    )
    keyed = with_country_key(attainment, "country_name")
    return trend_slopes(keyed, ATTAINMENT_YEARS, by=["country_key", "series_name"])


def country_research_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each country's mean score for papers in leading journals (ns) across editions.

    Award entries are cleaned first, then joined to the school list to get their country.
    """
    accepted, _ = validate_award_entries(load(spark, data_dir, AWARD_RANKINGS))
    entries = fill_with_mean(accepted.withColumn("ns", finite_or_null("ns")), "ns")
    school_list = load(spark, data_dir, SCHOOL_COUNTRIES).withColumn(
        "country", name_key("country")
    )
    yearly_stats = (
        with_listed_country(entries, "university_name", school_list)
        .dropna(subset=["country", "year", "ns"])
        .groupBy(F.col("country").alias("country_key"), "year")
        .agg(
            F.count("*").alias("n_entries"),
            F.sum("n_filled").alias("n_filled"),
            F.avg("ns").alias("mean_ns"),
        )
    )
    country_window = Window.partitionBy("country_key").orderBy("year")
    is_consecutive_year = F.lag("year").over(country_window) + 1 == F.col("year")
    change = F.col("mean_ns") - F.lag("mean_ns").over(country_window)
    return yearly_stats.withColumn("ns_change", F.when(is_consecutive_year, change))
