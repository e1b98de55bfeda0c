"""Missing-value reports for the raw datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions.missing import count_missing, is_missing
from gapwright.operators.missing import (
    missingness_patterns,
    missing_by_kind,
    missing_counts,
    null_counts,
    missing_count_distribution,
    filter_by_missing_count,
    split_complete,
)
from gapwright.operators.reshape import (
    column_name_to_year,
    aggregate_per_column,
    union_with_label,
)
from gapwright.plans.rules import REPAIRED_YEARS, validate_award_entries
from gapwright.sources.catalog import (
    ATTAINMENT,
    ATTAINMENT_YEARS,
    AWARD_RANKINGS,
    EXPENDITURE,
    EXPENDITURE_YEARS,
    IMPACT_MEASURES,
    IMPACT_RANKINGS,
    RAW_DATASETS,
    SCHOOL_PROFILES,
    TEACHING_RANKINGS,
)
from gapwright.sources.datasets import load, load_all


def null_profile_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the seven raw datasets."""
    tables = load_all(spark, data_dir, RAW_DATASETS)
    counts = union_with_label(
        {name: null_counts(table) for name, table in tables.items()}, "dataset"
    )
    return counts.withColumn("null_share", F.try_divide("n_null", "n_rows"))


def missing_profile_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty, blank and NaN values separately for each column of the school profiles."""
    return missing_by_kind(load(spark, data_dir, SCHOOL_PROFILES))


def missing_rate_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each impact measure's coverage per edition as full, partial or absent."""
    entries = load(spark, data_dir, IMPACT_RANKINGS)
    n_missing = F.col("n_missing")
    n_rows = F.col("n_rows")
    coverage = F.when(n_missing == 0, "full").when(n_missing == n_rows, "absent")
    return missing_counts(entries, IMPACT_MEASURES, by=["year"]).withColumns(
        {"missing_share": n_missing / n_rows, "coverage": coverage.otherwise("partial")}
    )


def gap_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expenditure rows by how many of their nine values are null or NaN."""
    return missing_count_distribution(
        load(spark, data_dir, EXPENDITURE), EXPENDITURE.published_columns
    )


def single_gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List expenditure rows with exactly one missing value, along with its column name."""
    rows = filter_by_missing_count(
        load(spark, data_dir, EXPENDITURE), EXPENDITURE.published_columns, 1
    )
    return rows.select(
        *EXPENDITURE.columns, F.get("missing_columns", 0).alias("missing_column")
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teaching-ranking rows without any null or NaN; placeholders count as values."""
    complete, _ = split_complete(load(spark, data_dir, TEACHING_RANKINGS))
    return complete


def rows_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the award-ranking entries that cleaning would drop, with the rejection reason."""
    _, rejected = validate_award_entries(load(spark, data_dir, AWARD_RANKINGS))
    return rejected.select(
        "record_id", "world_rank", "university_name", "award", "year", "reason"
    )


def attainment_gap_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missingness patterns per attainment series, to help choose an imputation method."""
    attainment = load(spark, data_dir, ATTAINMENT)
    patterns = missingness_patterns(
        attainment, list(ATTAINMENT_YEARS), by=["series_name"]
    )
    return patterns.withColumnsRenamed(
        {"n_present": "n_years", "group_share": "series_share"}
    )


def expenditure_repair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing expenditure values per year by whether the forest model can impute them."""
    expenditure = load(spark, data_dir, EXPENDITURE)
    rows = expenditure.withColumn(
        "is_lone", count_missing(expenditure, expenditure.columns) == 1
    )

    def build_coverage_aggs(column: str) -> dict[str, Column]:
        missing = is_missing(rows, column)
        has_one_missing = F.col("is_lone")
        is_modelled = column in REPAIRED_YEARS
        return {
            "n_gaps": F.count_if(missing),
            "n_repairable": F.count_if(missing & has_one_missing & F.lit(is_modelled)),
            "n_not_modelled": F.count_if(
                missing & has_one_missing & F.lit(not is_modelled)
            ),
            "n_several_gaps": F.count_if(missing & ~has_one_missing),
        }

    return column_name_to_year(
        aggregate_per_column(rows, EXPENDITURE_YEARS, build_coverage_aggs),
        EXPENDITURE_YEARS,
    )
