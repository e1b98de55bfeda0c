"""Chained imputation for expenditure rows that single-missing-value imputation cannot fill."""

from pyspark.sql import DataFrame, SparkSession

from gapwright.models.chained import impute_chained
from gapwright.sources.catalog import EXPENDITURE, EXPENDITURE_YEARS
from gapwright.sources.datasets import load
from gapwright.storage.workspace import output_folder, write_table


def expenditure_chained_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_iterations: int = 5,
) -> DataFrame:
    """Impute missing expenditure by chained regression in rows with at least one observed value.

    ``reports/imputation_convergence`` records the largest change in an imputed value per iteration.
    """
    expenditure_df = load(spark, data_dir, EXPENDITURE).select(
        "record_id", *EXPENDITURE_YEARS
    )
    result = impute_chained(expenditure_df, list(EXPENDITURE_YEARS), n_iterations)
    destination = output_folder(spark, output_dir, "expenditure-imputation")
    write_table(result.convergence, f"{destination}/reports/imputation_convergence")
    return result.rows
