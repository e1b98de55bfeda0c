"""Reshape columns into rows so that any number of columns can be processed in one scan."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import is_finite
from gapwright.functions.sql import constant_array
from gapwright.storage.workspace import create_literal_df


def alias_all(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_with_label(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union named tables, prepending ``label_column`` with each row's source table name."""
    return union_tables(
        table.select(F.lit(name).alias(label_column), "*")
        for name, table in tables.items()
    )


def spread(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions, for compute-heavy work on small inputs.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Iterable[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name`` with the ``build_aggregates(column)`` results.

    All columns share one aggregation. Without ``by``, an empty table still yields a row per column.
    """
    aggregates = {column: build_aggregates(column) for column in columns}
    arrays = {"column_name": constant_array(aggregates, "string")}
    for name in next(iter(aggregates.values())):
        arrays[name] = F.array(
            *(expressions[name] for expressions in aggregates.values())
        )
    return (
        df.groupBy(*by)
        .agg(*alias_all(arrays))
        .select(*by, F.inline(F.arrays_zip(*arrays)))
    )


def unpivot_finite_values(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` to one row per finite value: ``keep``, column_name and value."""
    unpivoted = df.unpivot(list(keep), list(columns), "column_name", "value")
    return unpivoted.filter(is_finite("value")).withColumn(
        "value", F.col("value").cast("double")
    )


def pad_column_report(
    report: DataFrame, columns: Iterable[str], count_columns: Sequence[str]
) -> DataFrame:
    """Pad a report to one row per column_name, filling missing ``count_columns`` with zero."""
    column_names = create_literal_df(
        report.sparkSession, ([name] for name in columns), "column_name string"
    )
    # The report has at most one row per requested column, so the broadcast size is bounded.
    return column_names.join(F.broadcast(report), "column_name", "left").fillna(
        0, list(count_columns)
    )


def column_name_to_year(report: DataFrame, years: Mapping[str, int]) -> DataFrame:
    """Replace a report's column_name with the corresponding ``year``."""
    column_names = constant_array(years, "string")
    year_values = constant_array(years.values(), "int")
    year = F.map_from_arrays(column_names, year_values)[F.col("column_name")]
    return report.withColumn("column_name", year).withColumnRenamed(
        "column_name", "year"
    )
