"""Backtests that evaluate imputation methods against held-out values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions.splits import is_held_out_md5
from gapwright.functions.text import name_key
from gapwright.models.backtest import compare_repairs
from gapwright.models.linear import fill_with_regression
from gapwright.models.metrics import mae, rmse
from gapwright.operators.fill import (
    fill_from_history,
    fill_with_group_median,
    fill_with_mean,
)
from gapwright.operators.series import estimate_from_neighbours
from gapwright.sources.catalog import (
    ATTAINMENT,
    ATTAINMENT_YEARS,
    IMPACT_FEATURES,
    IMPACT_RANKINGS,
)
from gapwright.sources.datasets import load

IMPACT_IMPUTERS = {
    "mean": partial(fill_with_mean, column="broad_impact"),
    "country_median": partial(
        fill_with_group_median, column="broad_impact", by="country"
    ),
    "school_history": partial(
        fill_from_history, column="broad_impact", entity="school_key", period="year"
    ),
    "regression": partial(
        fill_with_regression, target="broad_impact", features=IMPACT_FEATURES
    ),
}


def impact_repair_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four imputation methods for broad_impact on a 20% holdout set.

    Entries are split by school and edition, so redelivered duplicates cannot leak the target.
    """
    school_key = name_key("institution")
    entries = load(spark, data_dir, IMPACT_RANKINGS).withColumns(
        {"school_key": school_key, "entry_key": F.concat_ws(":", school_key, "year")}
    )
    is_held_out = is_held_out_md5("entry_key")
    return compare_repairs(entries, "broad_impact", is_held_out, IMPACT_IMPUTERS)


def attainment_interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linear interpolation with forward fill for each attainment series.

    Each of the n_test values that lie between two known values is estimated from those neighbours.
    """
    attainment = load(spark, data_dir, ATTAINMENT)
    points = estimate_from_neighbours(
        attainment, ATTAINMENT_YEARS, keep=["series_name"]
    )
    actual, linear, ffill = map(F.col, ("value", "on_line", "previous_value"))
    return points.groupBy("series_name").agg(
        F.count("*").alias("n_test"),
        F.count_if(F.abs(linear - actual) < F.abs(ffill - actual)).alias(
            "n_line_nearer"
        ),
        mae(linear, actual).alias("line_mae"),
        rmse(linear, actual).alias("line_rmse"),
        mae(ffill, actual).alias("carried_mae"),
        rmse(ffill, actual).alias("carried_rmse"),
    )
