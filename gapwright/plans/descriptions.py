"""Exploratory profiling of the raw datasets: shapes, previews, statistics and candidate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions.missing import is_finite
from gapwright.operators.correlation import pairwise_correlations
from gapwright.operators.describe import (
    describe_columns,
    describe_numbers,
    preview,
    schema_and_shape,
    summarize_numbers,
)
from gapwright.operators.keys import key_profile
from gapwright.operators.reshape import (
    column_name_to_year,
    union_tables,
    union_with_label,
)
from gapwright.sources.catalog import (
    ATTAINMENT,
    ATTAINMENT_YEARS,
    EXPENDITURE,
    EXPENDITURE_KEY,
    IMPACT_MEASURES,
    IMPACT_RANKINGS,
    RAW_DATASETS,
    SCHOOL_COUNTRIES,
    TEACHING_RANKINGS,
)
from gapwright.sources.datasets import load, load_all

# Likely join or update keys to check for uniqueness.
CANDIDATE_KEYS = (
    (EXPENDITURE, ("country",)),
    (EXPENDITURE, EXPENDITURE_KEY),
    (ATTAINMENT, ("country_name", "series_name")),
    (SCHOOL_COUNTRIES, ("school_name",)),
    (IMPACT_RANKINGS, ("institution", "year")),
)


def dataset_schemas_and_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns, types, row count and column count of the seven raw datasets."""
    tables = load_all(spark, data_dir, RAW_DATASETS)
    shapes = {name: schema_and_shape(table) for name, table in tables.items()}
    return union_with_label(shapes, "dataset")


def top_scores_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring entries of the impact ranking, breaking ties by record_id."""
    entries = load(spark, data_dir, IMPACT_RANKINGS).filter(is_finite("score"))
    scores = entries.select("record_id", "institution", "country", "year", "score")
    return preview(scores, [F.desc("score"), F.asc("record_id")], n_rows=20)


def describe_impact_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max of each impact-ranking measure."""
    return describe_numbers(load(spark, data_dir, IMPACT_RANKINGS), IMPACT_MEASURES)


def describe_mixed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe every column of the teaching ranking, including numbers stored as strings."""
    return describe_columns(load(spark, data_dir, TEACHING_RANKINGS)).drop("n_null")


def attainment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each attainment year with exact moments and approximate quartiles."""
    summary = summarize_numbers(
        load(spark, data_dir, ATTAINMENT), list(ATTAINMENT_YEARS)
    )
    return column_name_to_year(summary, ATTAINMENT_YEARS)


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the impact measures, to find predictors for imputation."""
    return pairwise_correlations(
        load(spark, data_dir, IMPACT_RANKINGS), IMPACT_MEASURES
    )


def join_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check candidate keys for uniqueness and report the join fan-out of each."""
    tables = load_all(spark, data_dir, (dataset for dataset, _ in CANDIDATE_KEYS))
    return union_tables(
        key_profile(tables[dataset.name], key).select(
            F.lit(dataset.name).alias("dataset"),
            F.lit(",".join(key)).alias("key_columns"),
            "*",
        )
        for dataset, key in CANDIDATE_KEYS
    )
