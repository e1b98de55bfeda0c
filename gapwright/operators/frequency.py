"""Distinct counts, value counts and modes.

Every operator aggregates map-side before shuffling, so even a heavily skewed value produces only
one shuffle row per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, NumericType, StructField

from gapwright.functions.sql import quoted
from gapwright.operators.reshape import pad_column_report, alias_all, union_tables
from gapwright.storage.workspace import materialize

# 2**14 registers per sketch give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact n_distinct, counting null as one value, and a has_null flag.

    Columns of the same type are unpivoted and deduplicated together. Multiple ``count_distinct``
    calls in one aggregation would instead make every expanded row as wide as all the columns.
    """
    types = dict(df.dtypes)

    def count_distinct_for_type(data_type: str) -> DataFrame:
        same_type_columns = [column for column in columns if types[column] == data_type]
        values = df.unpivot([], same_type_columns, "column_name", "value").distinct()
        return values.groupBy("column_name").agg(
            F.count("*").alias("n_distinct"),
            F.bool_or(F.isnull("value")).alias("has_null"),
        )

    counts = union_tables(
        map(count_distinct_for_type, sorted({types[column] for column in columns}))
    )
    return pad_column_report(counts, columns, ["n_distinct"]).fillna(False, "has_null")


def estimate_distinct_counts(
    df: DataFrame, columns: Mapping[str, str], by: str, total_label: str
) -> DataFrame:
    """Return n_rows and approximate distinct counts per group, plus a grand total row.

    ``by`` must be a string column. ``columns`` maps each output name to the column it counts; null
    counts as one value. The total merges the groups' HyperLogLog sketches, so the table is scanned
    once.
    """
    # Hash first so that nulls and empty strings are counted; the sketch would otherwise skip them.
    sketches = {
        name: F.hll_sketch_agg(F.xxhash64(column), _HLL_LG_CONFIG_K)
        for name, column in columns.items()
    }
    groups = df.groupBy(by).agg(F.count("*").alias("n_rows"), *alias_all(sketches))
    total = groups.agg(
        F.lit(total_label).alias(by),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *alias_all({name: F.hll_union_agg(name) for name in columns}),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in columns}
    return groups.unionByName(total).withColumns(estimates)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return n_rows, row_share and frequency_rank per value, including null. Ties share a rank."""
    counts = df.groupBy(column).agg(F.count("*").alias("n_rows"))
    n_rows, n_values = F.col("n_rows"), F.col("count")
    rank_window = Window.orderBy(n_rows.desc())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A table of n rows has fewer than sqrt(2n) distinct frequencies, which bounds both the window
    # and the broadcast: 1.4 million for a trillion rows.
    frequencies = (
        counts.groupBy("n_rows")
        .count()
        .select(
            "n_rows",
            (n_rows / F.sum(n_rows * n_values).over(full_window)).alias("row_share"),
            (F.sum(n_values).over(rank_window) - n_values + 1).alias("frequency_rank"),
        )
    )
    return counts.join(F.broadcast(frequencies), "n_rows").select(
        column, *frequencies.columns
    )


def frequent_values(df: DataFrame, top_n: int) -> DataFrame:
    """Return each column's ``top_n`` most frequent values, with place (rank), n_rows and row_share.

    Numeric values go in number_value and all others in text_value. Null counts as a value, but is
    never flagged ``is_mode``. Ties are ordered by ascending value, nulls last. n_distinct and
    n_null describe the whole column.
    """

    def build_value_struct(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        is_numeric = isinstance(field.dataType, NumericType)
        # Casting these types to double can lose precision and merge distinct values.
        is_high_precision = isinstance(field.dataType, (LongType, DecimalType))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(None if is_numeric else value).cast("string").alias("text_value"),
            F.lit(value if is_numeric else None).cast("double").alias("number_value"),
            F.lit(value if is_high_precision else None).cast("string").alias("digits"),
        )

    unpivoted = df.select(F.inline(F.array(*map(build_value_struct, df.schema))))
    counts = materialize(
        unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("n_rows"))
    )
    n_rows = F.col("n_rows")
    is_null = F.isnull("text_value") & F.isnull("number_value")
    column_stats = counts.groupBy("column_name").agg(
        F.count("*").alias("n_distinct"),
        F.zeroifnull(F.max(F.when(is_null, n_rows))).alias("n_null"),
        F.max(F.when(~is_null, n_rows)).alias("n_mode"),
        F.sum(n_rows).alias("n_all"),
    )
    order = n_rows.desc(), *map(F.asc_nulls_last, unpivoted.columns[1:])
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(*order))
    top_values = counts.withColumn("place", rank).filter(F.col("place") <= top_n)
    # There is one row per column, so the broadcast is bounded.
    return top_values.join(F.broadcast(column_stats), "column_name").select(
        *("column_name", "place", "text_value", "number_value", "n_rows"),
        (n_rows / F.col("n_all")).alias("row_share"),
        (~is_null & (n_rows == F.col("n_mode"))).alias("is_mode"),
        *("n_distinct", "n_null"),
    )


def mode_aggregates(value: str, frequency: str) -> tuple[Column, Column]:
    """Return aggregates for the non-null value with the highest ``frequency``, and that frequency.

    Ties are broken by the smallest value. If there are no non-null values, they are null and 0.
    """
    sort_key = F.struct((-F.col(frequency)).alias("lead"), F.col(value).alias("value"))
    mode_struct = F.min(F.when(F.col(value).isNotNull(), sort_key))
    return mode_struct["value"], F.zeroifnull(-mode_struct["lead"])


def modes(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each group's most frequent non-null value (mode) and related counts.

    n_mode counts rows equal to the mode, n_known non-null rows, n_rows all rows and n_choices
    distinct non-null values. Rows are weighted by the ``weight`` column if given.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    counts = df.groupBy(*by, column).agg(frequency.alias("_n"))
    mode, n_mode = mode_aggregates(column, "_n")
    return counts.groupBy(*by).agg(
        mode.alias("mode"),
        n_mode.alias("n_mode"),
        F.zeroifnull(F.sum(F.when(F.col(column).isNotNull(), F.col("_n")))).alias(
            "n_known"
        ),
        F.zeroifnull(F.sum("_n")).alias("n_rows"),
        F.count(column).alias("n_choices"),
    )


def tied_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all non-null modes of each string column, including ties, with n_rows and n_tied."""
    unpivoted = df.unpivot([], list(columns), "column_name", "mode_value").dropna()
    counts = unpivoted.groupBy("column_name", "mode_value").agg(
        F.count("*").alias("n_rows")
    )
    max_counts = (
        counts.groupBy("column_name", "n_rows")
        .count()
        .groupBy("column_name")
        .agg(
            F.max("n_rows").alias("n_rows"), F.max_by("count", "n_rows").alias("n_tied")
        )
    )
    # There is one row per column, so the broadcast is bounded.
    mode_rows = counts.join(F.broadcast(max_counts), ["column_name", "n_rows"])
    return mode_rows.select("column_name", "mode_value", "n_rows", "n_tied")
