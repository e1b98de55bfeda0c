"""Imputation without a model: constants, group statistics and linear interpolation."""

from pyspark.sql import DataFrame, SparkSession

from gapwright.functions.text import name_key
from gapwright.operators.fill import (
    fill_from_history,
    fill_with_constants,
    fill_with_group_means,
    fill_with_group_median,
    fill_with_group_mode,
)
from gapwright.operators.series import interpolate_years
from gapwright.plans.rules import NOT_AVAILABLE
from gapwright.sources.catalog import (
    ATTAINMENT,
    ATTAINMENT_YEARS,
    IMPACT_RANKINGS,
    SCHOOL_PROFILES,
)
from gapwright.sources.datasets import load

# Default fill values for the impact ranking. Ranks run from 1 to 20,000; 10000.5 is the midpoint.
IMPACT_DEFAULTS = {"country": NOT_AVAILABLE, "score": 0.0, "patents": 10000.5}


def fill_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing country, score and patents in the impact ranking with constant defaults."""
    entries = load(spark, data_dir, IMPACT_RANKINGS).select(
        "record_id", *IMPACT_DEFAULTS
    )
    return fill_with_constants(entries, IMPACT_DEFAULTS)


def fill_mode_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the profiles' gender ratios with the country mode, falling back to the global mode."""
    ratio_column = "stats_female_male_ratio"
    profiles = load(spark, data_dir, SCHOOL_PROFILES).select(
        "university_name", "country", ratio_column
    )
    return fill_with_group_mode(
        profiles, ratio_column, by="country", last_resort=NOT_AVAILABLE
    )


def fill_mean_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing attainment values with the mean of the same series and year across countries."""
    attainment = load(spark, data_dir, ATTAINMENT)
    return fill_with_group_means(attainment, list(ATTAINMENT_YEARS), by=["series_name"])


def fill_median_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill broad_impact with the exact country median, falling back to the global median."""
    entries = load(spark, data_dir, IMPACT_RANKINGS).select(
        "record_id", "country", "broad_impact"
    )
    return fill_with_group_median(entries, "broad_impact", by="country")


def fill_from_school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill broad_impact from the school's own entries in the same or nearest editions."""
    entries = load(spark, data_dir, IMPACT_RANKINGS).select(
        "record_id", name_key("institution").alias("school_key"), "year", "broad_impact"
    )
    return fill_from_history(
        entries, "broad_impact", entity="school_key", period="year"
    )


def attainment_interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert attainment to yearly time series, interpolating linearly between known years."""
    series = interpolate_years(
        load(spark, data_dir, ATTAINMENT), ATTAINMENT_YEARS, ["record_id"]
    )
    return series.withColumnRenamed("value", "figure")
