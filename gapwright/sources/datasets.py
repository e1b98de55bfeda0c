"""Load declared datasets and arbitrary tables from Parquet or from CSV with a header."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.errors import SchemaMismatchError
from gapwright.functions.sql import quoted
from gapwright.session import map_by_key
from gapwright.sources.catalog import Dataset, source_column_name
from gapwright.sources.csv_files import read_csv, read_header
from gapwright.storage.location import Location
from gapwright.storage.workspace import materialize


def locate_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> Location:
    """Find ``<name>.parquet``, or else ``<name>.csv``, in ``data_dir`` as a file or directory."""
    for extension in ("parquet", "csv"):
        location = Location(spark, f"{data_dir}/{dataset.name}.{extension}")
        if location.exists():
            return location
    raise FileNotFoundError(
        f"no {dataset.name}.parquet or {dataset.name}.csv in {data_dir}"
    )


def load(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    keep_extra_columns: bool = False,
) -> DataFrame:
    """Read a dataset, raising ``SchemaMismatchError`` if it does not match the declared schema.

    ``keep_extra_columns`` allows undeclared columns. They come last, as strings if read from CSV.
    """
    path = locate_dataset(spark, data_dir, dataset).path
    is_csv = path.endswith(".csv")
    source_df = _read_csv(spark, path, dataset) if is_csv else spark.read.parquet(path)
    df = _sanitize_column_names(source_df)
    extra_columns = [
        name for name in df.columns if keep_extra_columns and name not in dataset.types
    ]
    _require_types(
        dataset, {name: dtype for name, dtype in df.dtypes if name not in extra_columns}
    )
    if df.columns != [*dataset.columns, *extra_columns]:
        df = df.select(*dataset.columns, *extra_columns)
    # Materializing CSV validates every value, keeps generated IDs stable and makes scans splittable.
    return materialize(df) if is_csv else df


def load_all(
    spark: SparkSession,
    data_dir: str,
    datasets: Iterable[Dataset],
    keep_extra_columns: bool = False,
) -> dict[str, DataFrame]:
    """Load and validate several datasets concurrently, returning them keyed by name."""
    datasets_by_name = {dataset.name: dataset for dataset in datasets}
    return map_by_key(
        spark,
        lambda name: load(spark, data_dir, datasets_by_name[name], keep_extra_columns),
        datasets_by_name,
    )


def load_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as CSV with inferred types if it ends in '.csv', otherwise as Parquet."""
    is_csv = path.rstrip("/").lower().endswith(".csv")
    df = _sanitize_column_names(
        read_csv(spark, path) if is_csv else spark.read.parquet(path)
    )
    return materialize(df) if is_csv else df


def _sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace dots and backticks in column names with underscores, as Spark parses them as syntax."""
    names = [re.sub("[.`]", "_", name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def _read_csv(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read CSV using the dataset's column names, adding any missing ingestion metadata columns."""
    source_to_declared = {
        source_column_name(column): column for column in dataset.columns
    }
    rename_map = {
        name: source_to_declared.get(name, name) for name in read_header(spark, path)
    }
    fields = (
        f"{quoted(name)} {dataset.types.get(new_name, 'string')}"
        for name, new_name in rename_map.items()
    )
    missing_columns = dataset.types.keys() - rename_map.values()
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    metadata_columns = {
        "received_at": F.convert_timezone(None, F.lit("UTC"), modified_at)
    }
    df = read_csv(
        spark,
        path,
        ", ".join(fields),
        **(metadata_columns if "received_at" in missing_columns else {}),
    )
    if "record_id" in missing_columns:
        df = df.withColumn("record_id", F.monotonically_increasing_id())
    return df.withColumnsRenamed(rename_map)


def _require_types(dataset: Dataset, actual_types: Mapping[str, str]) -> None:
    errors = [
        f"{name} is missing" for name in dataset.types if name not in actual_types
    ]
    for name, data_type in actual_types.items():
        if name not in dataset.types:
            errors.append(f"{name} is not declared")
        elif data_type != dataset.types[name]:
            errors.append(f"{name} is {data_type}, not {dataset.types[name]}")
    if errors:
        raise SchemaMismatchError(f"{dataset.name}: {'; '.join(errors)}")
