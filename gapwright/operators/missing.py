"""Count missing values and filter rows by missingness. Only counts are shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import (
    MissingKind,
    any_missing,
    finite_or_null,
    count_missing,
    is_missing,
)
from gapwright.functions.sql import constant_array
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import alias_all, aggregate_per_column


def missing_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    kinds: MissingKind = MissingKind.GAP,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return n_rows and n_missing for each group and column_name."""
    n_rows = F.count("*")

    def build_aggregates(column: str) -> Mapping[str, Column]:
        return {
            "n_rows": n_rows,
            "n_missing": F.count_if(is_missing(df, column, kinds)),
        }

    return aggregate_per_column(df, columns or df.columns, build_aggregates, by)


def null_counts(df: DataFrame) -> DataFrame:
    """Return n_rows and n_null for each column_name."""
    return missing_counts(df, kinds=MissingKind.NULL).withColumnRenamed(
        "n_missing", "n_null"
    )


def missing_by_kind(df: DataFrame) -> DataFrame:
    """Return n_null, n_empty, n_blank, n_nan and n_present per column, summing to the row count."""

    def build_aggregates(column: str) -> Mapping[str, Column]:
        counts = {
            f"n_{kind.name.lower()}": F.count_if(is_missing(df, column, kind))
            for kind in MissingKind
        }
        return {**counts, "n_present": F.count("*") - sum(counts.values())}

    return aggregate_per_column(df, df.columns, build_aggregates)


def split_complete(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    kinds: MissingKind = MissingKind.GAP,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into complete and incomplete rows, checking ``columns`` (all by default)."""
    has_missing = any_missing(df, columns or df.columns, kinds)
    return df.filter(~has_missing), df.filter(has_missing)


def filter_by_missing_count(
    df: DataFrame, columns: Sequence[str], n_missing: int
) -> DataFrame:
    """Return rows missing exactly ``n_missing`` of ``columns``, listing them in missing_columns."""
    missing_names = F.array(
        *(F.when(is_missing(df, column), column) for column in columns)
    )
    matching = df.filter(count_missing(df, columns) == n_missing)
    return matching.withColumn("missing_columns", F.array_compact(missing_names))


def missing_count_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return n_rows and row_share per missing-value count (n_gaps), including empty buckets."""

    def build_bucket(n_missing: int) -> Column:
        n_rows = F.count_if(F.col("n_gaps") == n_missing)
        share = F.try_divide(n_rows, F.count("*"))
        return F.struct(
            *alias_all(
                {"n_gaps": F.lit(n_missing), "n_rows": n_rows, "row_share": share}
            )
        )

    buckets = F.array(*map(build_bucket, range(len(columns) + 1))).alias("tallies")
    missing_per_row = df.select(count_missing(df, columns).alias("n_gaps"))
    return missing_per_row.agg(buckets).select(F.inline("tallies"))


def missingness_patterns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count each group's rows by gap_pattern, a '0' (missing) or '1' (present) for each column.

    n_present is the number of ones, and group_share is the pattern's share of the group's rows.
    """
    presence_flags = (
        F.when(is_missing(df, column), "0").otherwise("1") for column in columns
    )
    patterns = df.groupBy(*by, F.concat(*presence_flags).alias("gap_pattern")).count()
    group_sizes = Lookup(
        df.groupBy(*by).agg(F.count("*").alias("_n_group")), by, match_nulls=True
    )
    return group_sizes.attach(patterns).select(
        *by,
        "gap_pattern",
        F.length(F.replace("gap_pattern", F.lit("0"))).alias("n_present"),
        F.col("count").alias("n_rows"),
        (F.col("count") / F.col("_n_group")).alias("group_share"),
    )


def missingness_bias(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each gap_column, compare the other columns between rows where it is missing and present.

    Returns the count and mean of the finite values in both groups. ``difference`` is the
    standardized mean difference. A value far from 0 means the data is not missing completely at
    random, so mean imputation would be biased. Pairs with n_lacking of 0 are omitted.
    """
    missing_flags = F.array(*(is_missing(df, column) for column in columns))
    exploded_flags = F.explode(
        F.map_from_arrays(constant_array(columns, "string"), missing_flags)
    )
    finite_values = alias_all({column: finite_or_null(column) for column in columns})
    flagged = df.select(exploded_flags.alias("gap_column", "_lacks"), *finite_values)

    def build_aggregates(column: str) -> Mapping[str, Column]:
        value_if_missing = F.when(F.col("_lacks"), F.col(column))
        value_if_present = F.when(~F.col("_lacks"), F.col(column))
        stddev = F.when(F.min(column) < F.max(column), F.stddev_samp(column))
        return {
            "n_lacking": F.count(value_if_missing),
            "n_having": F.count(value_if_present),
            "mean_lacking": F.avg(value_if_missing),
            "mean_having": F.avg(value_if_present),
            "difference": F.try_divide(
                F.avg(value_if_missing) - F.avg(value_if_present), stddev
            ),
        }

    return aggregate_per_column(
        flagged, columns, build_aggregates, by=["gap_column"]
    ).filter(F.col("n_lacking") > 0)
