"""Equal-width histograms for multiple columns at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwright.operators.reshape import unpivot_finite_values


def histograms(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Bin the finite values and return lower_edge, upper_edge and n_values per column_name and bin.

    Empty bins are included, and the last bin includes the maximum. A constant column has only bin 0
    and a column without values has no rows. Takes two scans regardless of the number of columns.
    """
    return bin_counts(
        unpivot_finite_values(df, columns).withColumn("n_rows", F.lit(1)), n_bins
    )


def bin_counts(value_counts: DataFrame, n_bins: int) -> DataFrame:
    """Compute ``histograms`` from (column_name, value) rows weighted by n_rows."""
    if n_bins < 1:
        raise ValueError("a histogram needs at least one bin")
    low, high, last_bin, bin_no = map(F.col, ("low", "high", "last_bin", "bin"))
    width = (high - low) / n_bins
    ranges = (
        value_counts.groupBy("column_name")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn("last_bin", F.when(low == high, 0).otherwise(n_bins - 1))
    )
    # A constant column has zero width, so try_divide() returns null, which least() ignores.
    assigned_bin = F.least(
        F.floor(F.try_divide(F.col("value") - low, width)), last_bin
    ).cast("int")
    # One range per column is broadcast, and at most n_bins counts are collected per column.
    counts = (
        value_counts.join(F.broadcast(ranges), "column_name")
        .groupBy(*ranges.columns, assigned_bin.alias("bin"))
        .agg(F.sum("n_rows").alias("count"))
        .groupBy(*ranges.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    return counts.withColumn("bin", F.explode(F.sequence(F.lit(0), last_bin))).select(
        "column_name",
        "bin",
        (low + bin_no * width).alias("lower_edge"),
        F.when(bin_no == last_bin, high)
        .otherwise(low + (bin_no + 1) * width)
        .alias("upper_edge"),
        F.zeroifnull(F.try_element_at("counts", bin_no)).alias("n_values"),
    )
