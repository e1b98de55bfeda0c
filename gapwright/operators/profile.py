"""Descriptive statistics for numeric columns, computed from a single table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.operators.distribution import Distribution
from gapwright.operators.histogram import bin_counts
from gapwright.operators.outliers import with_fences
from gapwright.operators.quantiles import QUARTILES, quantiles_from_distribution
from gapwright.operators.reshape import (
    unpivot_finite_values,
    pad_column_report,
    alias_all,
)


class NumberProfile:
    """Exact summary statistics, box plots and histograms of the given columns' finite values.

    The table is scanned once to compute per-column value counts, which all statistics are based on.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._columns = columns
        self._values = Distribution(
            unpivot_finite_values(df, columns), "value", ["column_name"]
        )

    def summary(self) -> DataFrame:
        """Return per-column counts, mean, sample stddev, min, max, quartiles and fences."""
        # Centre on the median to preserve precision: it is within a standard deviation of the mean.
        deviation = F.col("value") - F.col("median")
        n_rows = F.col("n_rows")
        offset = F.sum(n_rows * deviation) / F.col("n_values")
        sum_of_squares = (
            F.sum(n_rows * deviation * deviation) - F.col("n_values") * offset * offset
        )
        aggregates = {
            "n_distinct": F.count("*"),
            "mean": F.col("median") + offset,
            "stddev": F.sqrt(F.try_divide(sum_of_squares, F.col("n_values") - 1)),
            "min_value": F.min("value"),
            "max_value": F.max("value"),
        }
        count_columns = ["n_values", "n_distinct"]
        fence_columns = ["iqr", "lower_fence", "upper_fence"]
        report = pad_column_report(
            self._measure(aggregates), self._columns, count_columns
        )
        return report.select(
            "column_name", "n_values", *aggregates, *QUARTILES, *fence_columns
        )

    def box_plots(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return per-column quartiles, whiskers and the number of outliers beyond each fence."""
        value, n_rows = F.col("value"), F.col("n_rows")
        is_below = value < F.col("lower_fence")
        is_above = value > F.col("upper_fence")
        aggregates = {
            "whisker_low": F.least(F.min(F.when(~is_below, value)), "q1"),
            "whisker_high": F.greatest(F.max(F.when(~is_above, value)), "q3"),
            "n_below": F.sum(F.when(is_below, n_rows)),
            "n_above": F.sum(F.when(is_above, n_rows)),
        }
        selected_columns = columns or self._columns
        box_stats = self._measure(aggregates).filter(
            F.col("column_name").isin(*selected_columns)
        )
        report = pad_column_report(
            box_stats, selected_columns, ["n_values", "n_below", "n_above"]
        )
        return report.select("column_name", "n_values", *QUARTILES, *aggregates)

    def histograms(self, n_bins: int) -> DataFrame:
        """Return the edges and n_values of each column's equal-width bins."""
        return bin_counts(self._values.counts, n_bins)

    def _measure(self, aggregates: dict[str, Column]) -> DataFrame:
        """Join each column's value counts to its quartiles and fences, then aggregate."""
        quartiles = with_fences(quantiles_from_distribution(self._values))
        # There is one row per column, so the broadcast size is bounded.
        joined = self._values.counts.join(F.broadcast(quartiles), "column_name")
        return joined.groupBy(*quartiles.columns).agg(*alias_all(aggregates))
