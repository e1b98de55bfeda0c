"""Generic table profiling, and the profiling reports for each dataset job's raw input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gapwright.functions.missing import MissingKind
from gapwright.jobs.publishing import Reports
from gapwright.operators.describe import describe_columns, schema_and_shape
from gapwright.operators.frequency import distinct_counts, frequent_values
from gapwright.operators.missing import missing_by_kind, missing_counts, null_counts
from gapwright.operators.profile import NumberProfile
from gapwright.operators.reshape import column_name_to_year, union_with_label
from gapwright.plans.distributions import ATTAINMENT_BINS, BOX_PLOT_YEARS, IMPACT_BINS
from gapwright.session import map_by_key, run_concurrently
from gapwright.sources.catalog import ATTAINMENT_YEARS, RAW_DATASETS
from gapwright.sources.datasets import load_all
from gapwright.storage.workspace import output_folder, write_table

DEFAULT_BINS = 20
MAX_FREQUENT_VALUES = 20


def table_profile_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the frequent values, modes and statistics of every published column of all datasets."""
    tables = load_all(spark, data_dir, RAW_DATASETS)
    published = {
        dataset.name: tables[dataset.name].select(*dataset.published_columns)
        for dataset in RAW_DATASETS
    }
    return profile_tables(published, output_folder(spark, output_dir, "profile"))


def profile_tables(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write each table's statistics, then write and return ``profile/frequent_values``."""

    def profile_table(name: str) -> DataFrame:
        df = tables[name]
        type_map = F.create_map(
            *(F.lit(item) for name_and_type in df.dtypes for item in name_and_type)
        )
        stats_df = describe_columns(df).withColumn(
            "data_type", type_map[F.col("column_name")]
        )
        write_table(stats_df, f"{output_dir}/profile/statistics/{name}")
        return frequent_values(df, MAX_FREQUENT_VALUES)

    frequency_dfs = map_by_key(
        next(iter(tables.values())).sparkSession, profile_table, tables
    )
    return write_table(
        union_with_label(frequency_dfs, "dataset"),
        f"{output_dir}/profile/frequent_values",
    )


def table_reports(table: DataFrame) -> Reports:
    """Profile any table's schema, missing values and column distributions."""
    reports = {
        "schema": schema_and_shape(table),
        "missing": missing_by_kind(table),
        "statistics": describe_columns(table),
        "distinct_counts": distinct_counts(table, table.columns),
        "frequent_values": frequent_values(table, MAX_FREQUENT_VALUES),
    }
    numeric_columns = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    if numeric_columns:
        numeric_profile = NumberProfile(table, numeric_columns)
        reports["box_plots"] = numeric_profile.box_plots()
        reports["histograms"] = numeric_profile.histograms(DEFAULT_BINS)
    return reports


def school_profile_reports(profiles: DataFrame) -> Reports:
    """Report the number of null or empty values in each column."""
    return {
        "null_or_empty_counts": missing_counts(
            profiles, kinds=MissingKind.NULL | MissingKind.EMPTY
        )
    }


def impact_reports(entries: DataFrame) -> Reports:
    """Report null counts, and summary statistics and a histogram for broad_impact.

    The summary covers moments, distinct count (including null), quartiles and outlier fences.
    """
    impact_profile, null_counts_df = run_concurrently(
        entries.sparkSession,
        lambda: NumberProfile(entries, ["broad_impact"]),
        lambda: entries.sparkSession.createDataFrame(null_counts(entries).toArrow()),
    )
    n_null = null_counts_df.filter(F.col("column_name") == "broad_impact").first()[
        "n_null"
    ]
    n_distinct = F.col("n_distinct") + min(n_null, 1)
    return {
        "null_counts": null_counts_df,
        "broad_impact_summary": impact_profile.summary().withColumn(
            "n_distinct", n_distinct
        ),
        "broad_impact_histogram": impact_profile.histograms(IMPACT_BINS),
    }


def expenditure_reports(expenditure: DataFrame) -> Reports:
    """Report the row count and each column's null count."""
    return {"null_counts": null_counts(expenditure)}


def attainment_reports(attainment: DataFrame) -> Reports:
    """Report null counts, a summary and histogram per year, and box plots for three years."""
    year_profile = NumberProfile(attainment, list(ATTAINMENT_YEARS))
    year_reports = {
        "summary": year_profile.summary(),
        "histograms": year_profile.histograms(ATTAINMENT_BINS),
        "box_plots": year_profile.box_plots(BOX_PLOT_YEARS),
    }
    reports = {
        name: column_name_to_year(report, ATTAINMENT_YEARS)
        for name, report in year_reports.items()
    }
    return {**reports, "null_counts": null_counts(attainment)}


def column_statistics(table: DataFrame) -> Reports:
    """Report each column's null count, value count, moments, minimum and maximum."""
    return {"statistics": describe_columns(table)}
