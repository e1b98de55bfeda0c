"""Lossless reading and writing of CSV files with a header.

Spark's defaults trim whitespace, truncate timestamps to milliseconds and read empty strings as
null. In this dialect an empty field is null, ``""`` is an empty string, and embedded quotes are
escaped by doubling.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gapwright.errors import RowCountMismatchError
from gapwright.functions.csv_text import is_malformed
from gapwright.functions.missing import any_of
from gapwright.functions.sql import quoted
from gapwright.storage.location import Location

SINGLE_FILE_NAME = "part-00000.csv"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_INFERRED_TYPES = (
    IntegerType(),
    LongType(),
    DecimalType(38),
    DoubleType(),
    StringType(),
)
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Read a CSV file or directory with CR, LF or CRLF line endings.

    The read fails if a header, record or value does not match ``schema``. In non-string columns,
    ``""`` is null. Without a schema, numeric types are inferred at the cost of an extra pass over
    the data. ``extra_columns`` may reference a file's ``_metadata``.

    Spark cannot split a file in multiLine mode. Lines are therefore checked first, in parallel, so
    that files with one complete record per line can still be split across tasks.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.names if schema else read_header(spark, path)
    file_path = F.col("_metadata.file_path")
    multiline_files_df = (
        spark.read.text(path)
        .filter(is_malformed(F.col("value")))
        .select(file_path)
        .distinct()
    )
    # Safe to collect: at most one row per file, and the driver already holds the file listing.
    multiline_paths = [name for (name,) in multiline_files_df.collect()]

    def read_files(multi_line: bool) -> DataFrame:
        reader = _reader(spark).options(multiLine=multi_line, enforceSchema=False)
        df = reader.csv(path, StructType([StructField(n, StringType()) for n in names]))
        return df.filter(file_path.isin(multiline_paths) == multi_line).withColumns(
            extra_columns
        )

    raw_df = (
        read_files(False).union(read_files(True))
        if multiline_paths
        else read_files(False)
    )
    return raw_df.select(
        *map(_cast_field, schema or _infer_schema(raw_df, names)), *extra_columns
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or directory."""
    return _reader(spark).csv(path, multiLine=True).columns


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    n_rows: int | None = None,
    observation: Observation | None = None,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a CSV directory, overwriting previous output, and return the written rows.

    The ``_SUCCESS`` marker is written last. The directory holds one file per partition, or exactly
    one file if ``single_file`` is set.

    If ``n_rows`` is given, a different row count raises ``RowCountMismatchError`` and leaves the
    directory unchanged. Except on object stores, part files are staged and rows are counted during
    the write, which saves a scan.

    ``observation`` records the row count as n_rows, and the totals of the ``summed`` columns, which
    are excluded from the files.
    """
    spark, observation = df.sparkSession, observation or Observation()
    output_dir = Location(spark, path)
    output_dir.require_replaceable("csv")
    use_staging = (single_file or n_rows is not None) and output_dir.can_concatenate()
    string_columns = [
        F.col(quoted(name)) for name, data_type in df.dtypes if data_type == "string"
    ]
    has_newline = any_of(
        column.contains(char) for column in string_columns for char in "\r\n"
    )
    counts = F.count("*").alias("n_rows"), F.count_if(has_newline).alias("n_spanning")
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in summed)
    # Observe after the shuffle: Spark counts a retried task exactly once only in the write stage.
    partitioned_df = df.repartition(1) if single_file and not use_staging else df
    output_df = partitioned_df.observe(observation, *counts, *totals).drop(*summed)

    def validate_row_count(count_rows: Callable[[], int]) -> None:
        if n_rows is not None and (actual_count := count_rows()) != n_rows:
            raise RowCountMismatchError(
                f"{path} must get {n_rows} rows, not {actual_count}"
            )

    if use_staging:
        with output_dir.parent().staging_folder() as staging_dir:
            _writer(output_df).csv(staging_dir.path, header=not single_file)
            validate_row_count(lambda: observation.get["n_rows"])
            _merge_part_files(staging_dir, output_df.columns, output_dir, single_file)
    else:
        validate_row_count(df.count)
        _writer(output_df).csv(path)
    # multiLine makes files unsplittable, so enable it only if a record spans several lines.
    multi_line = observation.get["n_spanning"] > 0
    return (
        _reader(spark)
        .options(**_WRITE_OPTIONS)
        .csv(path, schema=output_df.schema, multiLine=multi_line)
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        return raw_value
    error_prefix = (
        f"MALFORMED_RECORD: {field.name} must be {field.dataType.simpleString()}, not "
    )
    cast_error = F.raise_error(F.concat(F.lit(error_prefix), raw_value))
    value = F.coalesce(raw_value.try_cast(field.dataType), cast_error)
    return F.when(raw_value != "", value).alias(field.name)


def _infer_schema(raw_df: DataFrame, names: Sequence[str]) -> StructType:
    """Infer the narrowest numeric type for each column, falling back to string.

    Spark's own inference would interpret '5:5' as a time of day.
    """

    def infer_type_index(column: Column) -> Column:
        *fits_integer_types, fits_double, _ = (
            column.try_cast(dtype).isNotNull() for dtype in _INFERRED_TYPES
        )
        is_integer = column.rlike(r"^\s*[+-]?[0-9]+\s*$")
        type_checks = [
            *(is_integer & fits for fits in fits_integer_types),
            fits_double,
            F.lit(True),
        ]
        return F.max(
            F.when(
                column != "",
                F.coalesce(*map(F.when, type_checks, range(len(type_checks)))),
            )
        )

    type_indices = (
        raw_df.agg(*(infer_type_index(F.col(quoted(name))) for name in names)).first()
        if names
        else ()
    )
    data_types = (
        _INFERRED_TYPES[-1 if index is None else index] for index in type_indices
    )
    return StructType(list(map(StructField, names, data_types)))


def _merge_part_files(
    staging_dir: Location,
    columns: Sequence[str],
    output_dir: Location,
    single_file: bool,
) -> None:
    """Move staged part files to ``output_dir``, optionally concatenated under a single header."""
    part_files = staging_dir.names()
    # Previous output is only overwritten here, by an empty write that produces the header file.
    empty_df = output_dir.spark.range(0).select(
        *(F.lit("").alias(name) for name in columns)
    )
    _writer(empty_df).option(_SUCCESS_MARKER_SETTING, False).csv(output_dir.path)
    (header_file,) = output_dir.names()
    (output_dir / header_file).move_to(staging_dir / "header")
    if single_file:
        staging_dir.concatenate(["header", *part_files], "joined").move_to(
            output_dir / SINGLE_FILE_NAME
        )
    else:
        for part_file in part_files:
            (staging_dir / part_file).move_to(output_dir / part_file)
    output_dir.mark_complete()


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(**_CSV_OPTIONS, **_WRITE_OPTIONS)


def _reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads any field equal to nullValue as null. A sentinel that appears in no file ensures
    # that only unquoted empty fields are null.
    return spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
