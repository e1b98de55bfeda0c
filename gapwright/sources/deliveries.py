"""Validate and parse delivered CSV files, each stored as one row with its text in ``content``.

Files are split into chunks of records, which are parsed in the task that reads the file. Chunks
are shuffled only if the file is large enough to make that task a straggler.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions import csv_text
from gapwright.functions.text import (
    PLAIN_DECIMAL_PATTERN,
    PLAIN_INTEGER_PATTERN,
    matches_fully,
)
from gapwright.operators.reshape import spread
from gapwright.settings import LARGE_FILE_BYTES
from gapwright.sources.catalog import DELIVERED_DATASETS, Dataset

RECORDS_PER_CHUNK = 1000

# Regex that a non-empty field of each declared type must match. The only delivered ints are years.
_FIELD_PATTERNS = {"double": PLAIN_DECIMAL_PATTERN, "int": "[0-9]{1,4}"}

# Inferred types from narrowest to widest.
_INFERRED_TYPES = ["integer", "double", "string"]


def split_into_chunks(files_df: DataFrame) -> DataFrame:
    """Split ``content`` into one row per chunk, with the header, chunk_no and an array of records.

    The header is also the first record of chunk 0. A file with no records yields one empty chunk.
    """
    records = F.col("records")
    last_chunk_no = ((F.array_size(records) - 1) / RECORDS_PER_CHUNK).cast("int")
    chunks = F.transform(
        F.sequence(F.lit(0), last_chunk_no),
        lambda chunk_no: F.slice(
            records, chunk_no * RECORDS_PER_CHUNK + 1, RECORDS_PER_CHUNK
        ),
    )
    passthrough_columns = files_df.drop("content").columns
    split_df = files_df.select(
        *passthrough_columns,
        _pushdown_barrier(csv_text.records("content")).alias("records"),
    )
    with_header_df = split_df.withColumn("header", F.get(records, 0))
    return with_header_df.select(
        *passthrough_columns,
        "header",
        F.posexplode(chunks).alias("chunk_no", "records"),
    )


def split_into_balanced_chunks(files_df: DataFrame) -> DataFrame:
    """Apply ``split_into_chunks``, repartitioning the chunks of large files to avoid skew."""
    size_bytes = F.zeroifnull(F.octet_length("content"))
    is_large = size_bytes > LARGE_FILE_BYTES.of(files_df.sparkSession)
    repartitioned_df = spread(
        split_into_chunks(files_df.filter(is_large)), ["file_id", "chunk_no"]
    )
    return split_into_chunks(files_df.filter(~is_large)).unionByName(repartitioned_df)


def parse_chunks(chunks_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse chunks using the declared header and types of ``dataset``. Empty fields become null.

    Each record has a file_id, file_name, record_no and ``outcome``: either 'loaded', with the
    dataset's columns, or 'quarantined_record', with its raw_text and a ``reason``. A file without
    the expected header yields a single 'quarantined_file' row.
    """
    is_valid_file = F.col("status") == "ok"
    validated_df = (
        chunks_df.withColumn("status", _file_status(F.lit(dataset.header)))
        .filter(is_valid_file | (F.col("chunk_no") == 0))
        .withColumn(
            "records",
            F.when(is_valid_file, F.col("records")).otherwise(F.array("header")),
        )
    )
    records_df = (
        _split_records(validated_df, "file_id", "file_name", "status")
        .filter(~is_valid_file | (F.col("record_no") > 0))
        .withColumn(
            "reason",
            F.when(is_valid_file, _record_rejection_reason(dataset)).otherwise(
                F.col("status")
            ),
        )
    )
    is_valid_record = F.col("reason").isNull()
    typed_columns = (
        F.when(is_valid_record & (F.get("fields", index) != ""), F.get("fields", index))
        .cast(dataset.types[column])
        .alias(column)
        for index, column in enumerate(dataset.published_columns)
    )
    outcome = F.when(is_valid_record, "loaded").when(
        is_valid_file, "quarantined_record"
    )
    return records_df.select(
        "file_id",
        "file_name",
        "record_no",
        *typed_columns,
        F.when(~is_valid_record, F.col("raw_text")).alias("raw_text"),
        "reason",
        outcome.otherwise("quarantined_file").alias("outcome"),
    )


def parse_by_header(
    chunks_df: DataFrame,
    declared_types: Mapping[str, str],
    required_columns: Sequence[str],
    keep_extra: bool,
) -> DataFrame:
    """Parse chunks, matching the columns in ``declared_types`` by header name in any order.

    Each record has file_id, record_no, the typed declared columns, and an ``extras`` map of the
    remaining columns as strings. An invalid record has its raw_text and a ``reason`` instead. An
    invalid file yields one such row, as record 0.
    """
    header_names = F.col("names")
    declared_names = F.lit(list(declared_types))
    has_valid_names = F.array_size(
        F.array_remove(F.array_distinct(header_names), "")
    ) == F.array_size(header_names)
    has_all_columns = F.array_size(F.array_except(declared_names, header_names)) == 0
    file_rejection_reason = (
        F.when(F.isnull("header"), "empty")
        .when(~(has_valid_names & has_all_columns).eqNullSafe(True), "bad_header")
        .when(
            F.lit(not keep_extra) & (F.array_size(header_names) > len(declared_types)),
            "undeclared_columns",
        )
    )
    is_valid_file = F.isnull("file_fault")
    validated_df = (
        chunks_df.withColumn(
            "names", _pushdown_barrier(csv_text.fields(F.col("header")))
        )
        .withColumn("file_fault", _pushdown_barrier(file_rejection_reason))
        .filter(is_valid_file | (F.col("chunk_no") == 0))
        .withColumn(
            "records",
            F.when(is_valid_file, F.col("records")).otherwise(F.array("header")),
        )
    )
    values = F.transform("fields", lambda field: F.when(field != "", field))
    matches_header = is_valid_file & (
        F.array_size("fields") == F.array_size(header_names)
    )
    records_df = (
        _split_records(validated_df, "file_id", "names", "file_fault")
        .filter(~is_valid_file | (F.col("record_no") > 0))
        .withColumn(
            "cells", F.when(matches_header, F.map_from_arrays(header_names, values))
        )
    )
    cells = F.col("cells")
    is_valid_record = F.isnull("reason")
    patterns = {
        name: _FIELD_PATTERNS[dtype]
        for name, dtype in declared_types.items()
        if dtype in _FIELD_PATTERNS
    }
    reason = F.coalesce(
        "file_fault",
        F.when(F.isnull("fields"), "damaged_quoting").when(
            cells.isNull(), "wrong_field_count"
        ),
        *(F.when(cells[name].isNull(), f"missing:{name}") for name in required_columns),
        *(
            F.when(~matches_fully(cells[name], pattern), f"bad_number:{name}")
            for name, pattern in patterns.items()
        ),
    )
    return records_df.withColumn("reason", reason).select(
        "file_id",
        "record_no",
        *(
            F.when(is_valid_record, cells[name]).cast(dtype).alias(name)
            for name, dtype in declared_types.items()
        ),
        F.map_filter(cells, lambda name, _: ~name.isin(*declared_types)).alias(
            "extras"
        ),
        F.when(~is_valid_record, F.col("raw_text")).alias("raw_text"),
        "reason",
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid ``parse_chunks`` records with file_id, file_name and the dataset's columns."""
    valid_df = parsed_df.filter(F.col("outcome") == "loaded")
    return valid_df.drop("record_no", "raw_text", "reason", "outcome")


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return each file's status, line ending, record count and malformed record count."""
    header_map_args = (
        F.lit(value)
        for dataset in DELIVERED_DATASETS
        for value in (dataset.name, dataset.header)
    )
    status = _file_status(F.try_element_at(F.create_map(*header_map_args), "dataset"))
    chunks_df = split_into_balanced_chunks(
        files_df.withColumn("record_end", csv_text.record_end("content"))
    )
    file_info = F.struct(
        status.alias("status"), F.array_size(F.split("header", ",")).alias("width")
    )
    validated_df = chunks_df.withColumn("file", _pushdown_barrier(file_info)).select(
        "*", "file.*"
    )
    group_columns = ("file_id", "dataset", "status", "record_end")
    is_malformed = ~F.array_size("fields").eqNullSafe(F.col("width"))
    return (
        _split_records(validated_df, *group_columns, "width")
        .groupBy(*group_columns)
        .agg(
            F.count_if(F.col("record_no") > 0).alias("n_records"),
            F.when(F.col("status") == "ok", F.count_if(is_malformed)).alias(
                "n_malformed"
            ),
        )
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file from its well-formed records."""
    header_names = _pushdown_barrier(csv_text.fields(F.col("header")))
    cells_df = (
        _split_records(
            split_into_balanced_chunks(files_df).withColumn("names", header_names),
            "file_id",
            "names",
        )
        .filter(F.array_size("fields") == F.array_size("names"))
        .select(
            "file_id",
            "names",
            "record_no",
            F.posexplode("fields").alias("place", "text"),
        )
    )
    text = F.col("text")
    type_index = (
        F.when(matches_fully(text, PLAIN_INTEGER_PATTERN), 0)
        .when(matches_fully(text, PLAIN_DECIMAL_PATTERN), 1)
        .otherwise(2)
    )
    is_value = (F.col("record_no") > 0) & (text != "")
    widest_type = F.get(F.lit(_INFERRED_TYPES), F.max(F.when(is_value, type_index)))
    return cells_df.groupBy(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        F.get("names", "place").alias("column_name"),
    ).agg(
        F.coalesce(widest_type, F.lit("string")).alias("inferred_type"),
        F.count_if(is_value).alias("n_values"),
    )


def _file_status(expected_header: Column) -> Column:
    header = F.col("header")
    status = F.when(header == expected_header, "ok")
    return status.when(header.isNull(), "empty").otherwise("bad_header")


def _split_records(chunks_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode chunks into one row per record, with record_no (0 for the header), raw_text and fields.

    An empty file yields one row in which these columns are null.
    """
    exploded_records = F.posexplode_outer("records").alias("no", "raw_text")
    return chunks_df.select(*passthrough_columns, "chunk_no", exploded_records).select(
        *passthrough_columns,
        (F.col("chunk_no") * RECORDS_PER_CHUNK + F.col("no")).alias("record_no"),
        "raw_text",
        _pushdown_barrier(csv_text.fields(F.col("raw_text"))).alias("fields"),
    )


def _pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that predicate pushdown does not re-evaluate it.

    Spark inlines a plain projection into each downstream filter that uses it, but not a generator.
    """
    return F.explode(F.array(expr))


def _record_rejection_reason(dataset: Dataset) -> Column:
    """Return the first reason a record fails validation against ``dataset``, or null if valid."""
    columns = dataset.published_columns
    reason = F.when(F.col("fields").isNull(), "damaged_quoting")
    reason = reason.when(F.array_size("fields") != len(columns), "wrong_field_count")
    for index, column in enumerate(columns):
        if pattern := _FIELD_PATTERNS.get(dataset.types[column]):
            is_number_or_empty = matches_fully(
                F.get("fields", index), f"(?:{pattern})?"
            )
            reason = reason.when(~is_number_or_empty, f"bad_number:{column}")
    return reason
