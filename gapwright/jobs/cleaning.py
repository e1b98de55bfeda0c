"""Cleaning logic and publishing configuration for the seven dataset jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions.missing import is_missing
from gapwright.functions.splits import is_held_out
from gapwright.jobs import profiling
from gapwright.jobs.publishing import (
    DEFAULT_JOB_OPTIONS,
    CleaningResult,
    DatasetJob,
    JobOptions,
    RowCountSource,
)
from gapwright.models.forest import TrainingSet, fill_single_missing
from gapwright.models.linear import fill_with_regression
from gapwright.models.metrics import rmse
from gapwright.operators.fill import fill_missing, fill_with_mode, finite_mean
from gapwright.operators.frequency import mode_aggregates
from gapwright.operators.missing import split_complete
from gapwright.operators.reshape import column_name_to_year, aggregate_per_column
from gapwright.plans.rules import (
    NOT_AVAILABLE,
    REPAIRED_YEARS,
    filter_complete_expenditure,
    has_expenditure_key,
    has_name_and_award,
    validate_award_entries,
)
from gapwright.session import cached, run_concurrently
from gapwright.sources.catalog import (
    ATTAINMENT,
    AWARD_RANKINGS,
    EXPENDITURE,
    EXPENDITURE_YEARS,
    IMPACT_FEATURES,
    IMPACT_RANKINGS,
    SCHOOL_COUNTRIES,
    SCHOOL_PROFILES,
    TEACHING_RANKINGS,
)
from gapwright.storage.workspace import materialize_with_metrics, create_literal_df


def clean_profiles(profiles: DataFrame) -> CleaningResult:
    """Fill null gender ratios with the mode of all rows, then drop schools without subjects."""
    filled_df = fill_with_mode(profiles, "stats_female_male_ratio")
    valid_df, _ = split_complete(filled_df, ["subjects_offered"])
    _, dropped_df = split_complete(profiles, ["subjects_offered"])
    return CleaningResult(valid_df, dropped=dropped_df)


def clean_impact(entries: DataFrame) -> CleaningResult:
    """Impute null broad_impact values with least-squares regression on the nine features."""
    return CleaningResult(
        fill_with_regression(entries, "broad_impact", IMPACT_FEATURES)
    )


def clean_expenditure(expenditure: DataFrame) -> CleaningResult:
    """Impute a row's only missing value with a random forest, if it is in ``REPAIRED_YEARS``.

    The 1995 model holds out 20% of the complete rows to estimate the imputation error.
    """
    spark = expenditure.sparkSession
    held_out, (eval_year, *other_years) = is_held_out("record_id"), REPAIRED_YEARS
    with cached(
        filter_complete_expenditure(expenditure).select("record_id", *EXPENDITURE_YEARS)
    ) as complete_df:
        # This populates the cache; otherwise each concurrent fit would scan the input.
        full_training_set = TrainingSet(complete_df, EXPENDITURE_YEARS)
        eval_model, other_models = run_concurrently(
            spark,
            lambda: TrainingSet(complete_df.filter(~held_out), EXPENDITURE_YEARS).fit(
                eval_year
            ),
            lambda: full_training_set.fit_each(other_years),
        )
        predictions_df = eval_model.predict(complete_df.filter(held_out), "prediction")
        holdout_metrics = predictions_df.agg(
            F.count("*"), rmse(F.col("prediction"), F.col(eval_year))
        ).collect()
    cleaned_df = fill_single_missing(
        expenditure, {eval_year: eval_model, **other_models}, has_expenditure_key()
    )

    def build_imputation_counts(column: str) -> dict[str, Column]:
        return {
            "n_filled": F.count_if(F.col("column_name") == column),
            "n_left": F.count_if(is_missing(cleaned_df, column)),
        }

    imputed_rows_df = column_name_to_year(
        cleaned_df.filter(F.col("n_filled") > 0), EXPENDITURE_YEARS
    )
    reports = {
        "holdout_error": create_literal_df(
            spark, holdout_metrics, "n_test bigint, rmse double"
        ),
        "gaps_by_year": column_name_to_year(
            aggregate_per_column(
                cleaned_df, EXPENDITURE_YEARS, build_imputation_counts
            ),
            EXPENDITURE_YEARS,
        ),
        "filled_cells": imputed_rows_df.select(
            "record_id", F.col("year").alias("filled_year")
        ),
    }
    return CleaningResult(cleaned_df, reports)


def clean_awards(entries: DataFrame) -> CleaningResult:
    """Drop entries without a name or award score, then fill ns with the mean of the remaining rows.

    Null counts for every column at all three stages are computed in a single scan.
    """
    valid_df, dropped_df = validate_award_entries(entries)
    fill_values = {"ns": F.lit(finite_mean(valid_df, "ns"))}
    is_valid = has_name_and_award()

    def build_null_counts(column: str) -> dict[str, Column]:
        filled_col = (
            F.coalesce(column, fill_values[column])
            if column in fill_values
            else F.col(column)
        )
        return {
            "n_null_before": F.count_if(F.isnull(column)),
            "n_null_after_dropping": F.count_if(is_valid & F.isnull(column)),
            "n_null_after_filling": F.count_if(is_valid & filled_col.isNull()),
        }

    reports = {
        "null_counts": aggregate_per_column(entries, entries.columns, build_null_counts)
    }
    return CleaningResult(fill_missing(valid_df, fill_values), reports, dropped_df)


def clean_teaching(entries: DataFrame) -> CleaningResult:
    """Fill null gender ratios with the mode, or with 'Not Available' if null is most frequent.

    A single aggregation provides the frequency report, the mode and the input row count.
    """
    ratio_column = "female_male_ratio"
    counts_df, metrics = materialize_with_metrics(
        entries.groupBy(ratio_column).agg(F.count("*").alias("n_rows")),
        n_null=F.zeroifnull(F.sum(F.when(F.isnull(ratio_column), F.col("n_rows")))),
        **dict(zip(("mode", "n_mode"), mode_aggregates(ratio_column, "n_rows"))),
    )
    fill_value = (
        NOT_AVAILABLE if metrics["n_null"] > metrics["n_mode"] else metrics["mode"]
    )
    filled_df = fill_missing(entries, {ratio_column: F.lit(fill_value)})
    return CleaningResult(filled_df, {"ratio_counts": counts_df})


PROFILES_JOB = DatasetJob(
    SCHOOL_PROFILES,
    profiling.school_profile_reports,
    clean_profiles,
    rows_in=RowCountSource("null_or_empty_counts", "max(n_rows)"),
)
IMPACT_JOB = DatasetJob(
    IMPACT_RANKINGS,
    profiling.impact_reports,
    clean_impact,
    rows_in=RowCountSource("null_counts", "max(n_rows)"),
)
EXPENDITURE_JOB = DatasetJob(
    EXPENDITURE,
    profiling.expenditure_reports,
    clean_expenditure,
    rows_in=RowCountSource("null_counts", "max(n_rows)"),
)
ATTAINMENT_JOB = DatasetJob(ATTAINMENT, profiling.attainment_reports, single_file=True)
SCHOOL_LIST_JOB = DatasetJob(
    SCHOOL_COUNTRIES, profiling.column_statistics, single_file=True
)
AWARDS_JOB = DatasetJob(
    AWARD_RANKINGS,
    profiling.column_statistics,
    clean_awards,
    single_file=True,
    rows_in=RowCountSource("statistics", "max(n_null + n_present)"),
)
TEACHING_JOB = DatasetJob(
    TEACHING_RANKINGS,
    profiling.column_statistics,
    clean_teaching,
    single_file=True,
    rows_in=RowCountSource("ratio_counts", "sum(n_rows)"),
)

DATASET_JOBS = (
    PROFILES_JOB,
    IMPACT_JOB,
    EXPENDITURE_JOB,
    ATTAINMENT_JOB,
    SCHOOL_LIST_JOB,
    AWARDS_JOB,
    TEACHING_JOB,
)


def profiles_clean_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: JobOptions = DEFAULT_JOB_OPTIONS,
) -> DataFrame:
    """Publish school profiles with imputed gender ratios, excluding schools without subjects."""
    return PROFILES_JOB.run(spark, data_dir, output_dir, options).rows


def impact_linear_repair_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: JobOptions = DEFAULT_JOB_OPTIONS,
) -> DataFrame:
    """Publish the impact ranking with missing broad_impact values imputed by linear regression."""
    return IMPACT_JOB.run(spark, data_dir, output_dir, options).rows


def expenditure_forest_repair_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: JobOptions = DEFAULT_JOB_OPTIONS,
) -> DataFrame:
    """Publish expenditure, imputing a row's only missing year (filled_year) by random forest."""
    result = EXPENDITURE_JOB.run(spark, data_dir, output_dir, options)
    with_year_df = column_name_to_year(result.cleaned, EXPENDITURE_YEARS)
    return with_year_df.select(*EXPENDITURE.columns, F.col("year").alias("filled_year"))


def attainment_publish_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: JobOptions = DEFAULT_JOB_OPTIONS,
) -> DataFrame:
    """Publish attainment unchanged as a single file, with distribution reports for each year."""
    return ATTAINMENT_JOB.run(spark, data_dir, output_dir, options).rows


def school_countries_publish_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: JobOptions = DEFAULT_JOB_OPTIONS,
) -> DataFrame:
    """Publish the school list unchanged as a single file, with summary statistics and null counts."""
    return SCHOOL_LIST_JOB.run(spark, data_dir, output_dir, options).rows


def award_clean_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: JobOptions = DEFAULT_JOB_OPTIONS,
) -> DataFrame:
    """Publish the award ranking as a single file, dropping invalid entries and imputing ns."""
    return AWARDS_JOB.run(spark, data_dir, output_dir, options).rows


def teaching_ratio_repair_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: JobOptions = DEFAULT_JOB_OPTIONS,
) -> DataFrame:
    """Publish the teaching ranking as a single file, with all null gender ratios filled."""
    return TEACHING_JOB.run(spark, data_dir, output_dir, options).rows
