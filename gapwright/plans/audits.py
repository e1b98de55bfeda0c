"""Data quality audits beyond null counts: decimal shifts, missingness bias, duplicates, drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.operators.drift import period_drift
from gapwright.operators.keys import count_duplicate_key_changes, count_duplicate_rows
from gapwright.operators.missing import missingness_bias
from gapwright.operators.reshape import union_with_label
from gapwright.operators.series import find_decimal_shifts
from gapwright.plans.schools import with_school_key
from gapwright.sources.catalog import (
    ATTAINMENT,
    ATTAINMENT_YEARS,
    AWARD_MEASURES,
    AWARD_RANKINGS,
    EXPENDITURE,
    EXPENDITURE_YEARS,
    IMPACT_MEASURES,
    IMPACT_RANKINGS,
    RAW_DATASETS,
)
from gapwright.sources.datasets import load, load_all


def slipped_decimal_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List expenditure and attainment values that are off by a power of ten, with suggested fixes.

    A single such value can dominate a model's error, so review them before imputation.
    """
    shifts_by_dataset = {
        dataset.name: find_decimal_shifts(
            load(spark, data_dir, dataset), years, keep=["record_id"]
        )
        for dataset, years in (
            (EXPENDITURE, EXPENDITURE_YEARS),
            (ATTAINMENT, ATTAINMENT_YEARS),
        )
    }
    return union_with_label(shifts_by_dataset, "dataset").withColumnRenamed(
        "value", "figure"
    )


def award_gap_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether award entries missing a measure differ from the rest, before imputing it."""
    return missingness_bias(load(spark, data_dir, AWARD_RANKINGS), AWARD_MEASURES)


def impact_resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes in redelivered impact entries by edition and column."""
    entries = load(spark, data_dir, IMPACT_RANKINGS).filter(F.col("year").isNotNull())
    return count_duplicate_key_changes(
        with_school_key(entries, "institution"),
        key=["year", "school_key"],
        order=["received_at", "record_id"],
        columns=["country", *IMPACT_MEASURES],
        by=["year"],
    )


def impact_edition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each impact measure between consecutive editions.

    Large drift suggests a methodology change; models and fill values should not be reused across it.
    """
    drift = period_drift(
        load(spark, data_dir, IMPACT_RANKINGS), IMPACT_MEASURES, "year"
    )
    return drift.withColumnRenamed("previous_period", "previous_year")


def repeated_rows_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each raw dataset, comparing all published columns.

    Duplicates bias means, modes and models, so a high count is worth investigating.
    """
    tables = load_all(spark, data_dir, RAW_DATASETS)
    counts = {
        dataset.name: count_duplicate_rows(
            tables[dataset.name], dataset.published_columns
        )
        for dataset in RAW_DATASETS
    }
    return union_with_label(counts, "dataset")
