"""Typed table profiles: schema and shape, summary statistics and row previews."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from gapwright.functions.missing import finite_or_null
from gapwright.functions.sql import constant_array, quoted
from gapwright.functions.text import plain_number
from gapwright.operators.quantiles import approximate_quartiles
from gapwright.operators.reshape import (
    unpivot_finite_values,
    pad_column_report,
    alias_all,
    aggregate_per_column,
    union_tables,
)

# Whole-stage codegen supports at most 100 aggregation buffer fields. Each column needs nine.
_COLUMNS_PER_AGGREGATION = 8


def schema_and_shape(df: DataFrame) -> DataFrame:
    """Return each column's position, name and type, along with the table's n_rows and n_columns."""
    names, types = (constant_array(values, "string") for values in zip(*df.dtypes))
    row_count = df.agg(F.count("*").alias("n_rows"))
    return row_count.select(
        "n_rows", F.posexplode(names).alias("place", "column_name")
    ).select(
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.get(types, "place").alias("data_type"),
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
    )


def preview(df: DataFrame, order: Sequence[Column], n_rows: int = 20) -> DataFrame:
    """Return the first ``n_rows`` rows sorted by ``order``, with the row number in ``place``.

    Each task emits only its local top ``n_rows`` rows.
    """
    first_rows = df.orderBy(*order).limit(n_rows)
    return first_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def describe_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return count, mean, sample standard deviation, min and max of each column's finite values."""
    finite_values = df.select(
        *alias_all({column: finite_or_null(column) for column in columns})
    )
    return aggregate_per_column(
        finite_values, finite_values.columns, _summary_aggregates
    )


def summarize_numbers(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0001
) -> DataFrame:
    """Return the ``describe_numbers`` statistics plus quartiles accurate to ``rank_error``."""
    aggregates = {
        **_summary_aggregates("value"),
        **approximate_quartiles("value", rank_error),
    }
    summary = (
        unpivot_finite_values(df, columns)
        .groupBy("column_name")
        .agg(*alias_all(aggregates))
    )
    return pad_column_report(summary, columns, ["n_values"]).select(
        "column_name",
        "n_values",
        "mean",
        "stddev",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile every column, regardless of type, starting with its n_null and n_present.

    Numeric statistics cover finite numbers and strings that parse as plain decimals. String
    columns also get their min and max. Columns are aggregated in small batches, so a columnar
    source reads each column once. String columns are batched separately because a string in the
    aggregation buffer disables whole-stage codegen.
    """
    with_numeric = df.withColumns(
        {f"_number_{field.name}": _cast_to_double(field) for field in df.schema}
    )
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    non_string_columns = [name for name in df.columns if name not in string_columns]

    def build_aggregates(column: str) -> Mapping[str, Column]:
        counts = {
            "n_null": F.count("*") - F.count(column),
            "n_present": F.count(column),
        }
        min_max = {"min_text": F.min(column), "max_text": F.max(column)}
        if column in non_string_columns:
            min_max = dict.fromkeys(min_max, F.lit(None).cast("string"))
        return counts | _summary_aggregates(f"_number_{column}") | min_max

    batches = (
        columns[start : start + _COLUMNS_PER_AGGREGATION]
        for columns in (string_columns, non_string_columns)
        for start in range(0, len(columns), _COLUMNS_PER_AGGREGATION)
    )
    return union_tables(
        aggregate_per_column(with_numeric, batch, build_aggregates) for batch in batches
    ).withColumnsRenamed(
        {"n_values": "n_numeric", "min_value": "min_number", "max_value": "max_number"}
    )


def _cast_to_double(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return finite_or_null(field.name)
    if isinstance(field.dataType, StringType):
        return plain_number(F.col(quoted(field.name)))
    return F.lit(None).cast("double")


def _summary_aggregates(column: str) -> dict[str, Column]:
    return {
        "n_values": F.count(column),
        "mean": F.avg(column),
        "stddev": F.stddev_samp(column),
        "min_value": F.min(column),
        "max_value": F.max(column),
    }
