"""Distribution statistics for charts: quartiles, histograms, box plots and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.operators.histogram import histograms
from gapwright.operators.outliers import (
    find_outliers,
    remove_outliers_iteratively,
    with_fences,
)
from gapwright.operators.profile import NumberProfile
from gapwright.operators.quantiles import estimate_quartiles, exact_quantiles
from gapwright.operators.reshape import unpivot_finite_values, column_name_to_year
from gapwright.sources.catalog import (
    ATTAINMENT,
    ATTAINMENT_YEARS,
    AWARD_MEASURES,
    AWARD_RANKINGS,
    IMPACT_RANKINGS,
)
from gapwright.sources.datasets import load

IMPACT_BINS = 10
ATTAINMENT_BINS = 20
BOX_PLOT_YEARS = ("y1985", "y1990", "y1995")


def broad_impact_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of broad_impact within 1% rank error, with the outlier fences."""
    return with_fences(
        estimate_quartiles(load(spark, data_dir, IMPACT_RANKINGS), "broad_impact")
    )


def country_score_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every country's score quartiles in the impact ranking within 1% rank error."""
    return estimate_quartiles(
        load(spark, data_dir, IMPACT_RANKINGS), "score", by=["country"]
    )


def indicator_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, interpolated quartiles of every award-ranking measure per edition."""
    unpivoted = unpivot_finite_values(
        load(spark, data_dir, AWARD_RANKINGS), AWARD_MEASURES, keep=["year"]
    )
    return exact_quantiles(unpivoted, "value", by=["year", "column_name"])


def score_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the impact-ranking entries whose score lies outside their edition's outlier fences."""
    entries = _load_entries_with_year(spark, data_dir).select(
        "record_id", "institution", "year", "score"
    )
    return find_outliers(entries, "score", by=["year"])


def score_iterated_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove each edition's score outliers until none remain, for a robust mean."""
    return remove_outliers_iteratively(
        _load_entries_with_year(spark, data_dir), "score", by=["year"]
    )


def broad_impact_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of broad_impact with ten equal-width bins."""
    entries = load(spark, data_dir, IMPACT_RANKINGS)
    return histograms(entries, ["broad_impact"], IMPACT_BINS).drop("column_name")


def attainment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each attainment year with twenty equal-width bins."""
    counts = histograms(
        load(spark, data_dir, ATTAINMENT), list(ATTAINMENT_YEARS), ATTAINMENT_BINS
    )
    return column_name_to_year(counts, ATTAINMENT_YEARS)


def attainment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for attainment in 1985, 1990 and 1995."""
    box_stats = NumberProfile(
        load(spark, data_dir, ATTAINMENT), BOX_PLOT_YEARS
    ).box_plots()
    return column_name_to_year(box_stats, ATTAINMENT_YEARS)


def _load_entries_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, IMPACT_RANKINGS).filter(F.col("year").isNotNull())
