"""Pre-ingestion checks on the files that publishers deliver."""

from pyspark.sql import DataFrame, SparkSession

from gapwright.sources.catalog import LANDED_FILES
from gapwright.sources.datasets import load
from gapwright.sources.deliveries import infer_column_types, validate_files


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivered file for content, header, record terminators and malformed records."""
    return validate_files(load(spark, data_dir, LANDED_FILES))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types, to detect non-numeric text in numeric columns."""
    return infer_column_types(load(spark, data_dir, LANDED_FILES))
