"""Per-group value distributions, used for exact quantiles, ranks and box plots.

Sorting a group's rows would put all of them in one task. Instead, rows are first aggregated to a
count per distinct value, and only those counts are sorted. Published figures have few digits, so
cardinality stays low regardless of row count. If a group has too many distinct values for one task,
they are split into range slices, and only the slice totals are accumulated across the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwright.functions.missing import is_finite
from gapwright.operators.slices import with_range_slices
from gapwright.settings import ROWS_PER_TASK
from gapwright.storage.workspace import materialize_with_metrics


class Distribution:
    """Row counts per group for each finite value of a numeric column.

    The input is scanned once. ``counts`` is a materialized table with the ``by`` columns, value and
    n_rows. ``is_narrow`` indicates whether every group's distinct values fit in one task.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        by: Sequence[str] = (),
        weight: str | None = None,
    ):
        """Materialize the value counts, weighting rows by the ``weight`` column if given."""
        n_rows = F.sum(weight) if weight else F.count("*")
        grouped = df.filter(is_finite(column)).groupBy(
            *by, F.col(column).alias("value")
        )
        self.by = list(by)
        self.counts, metrics = materialize_with_metrics(
            grouped.agg(n_rows.alias("n_rows")), n_values=F.count("*")
        )
        self._n_values = metrics["n_values"]
        self._limit = ROWS_PER_TASK.of(df.sparkSession)
        self.is_narrow = (
            self._n_values <= self._limit or self._widest_group() <= self._limit
        )

    def cumulative(self) -> DataFrame:
        """Return ``counts`` with n_below (rows with a lower value) and n_total, both per group."""
        if self.is_narrow:
            return self.counts.withColumns(_cumulative_counts(self.by, "value"))

        sliced = with_range_slices(self.counts, self._n_values)
        # Wrap the join keys in a struct to make the join null-safe.
        sliced = sliced.withColumn("_part", F.struct(*self.by, "_slice"))
        slice_sizes = sliced.groupBy("_part").agg(F.sum("n_rows").alias("n_rows"))
        totals = _cumulative_counts(
            [f"_part.{column}" for column in self.by], "_part._slice"
        )
        slice_offsets = slice_sizes.select(
            "_part",
            totals["n_below"].alias("_start"),
            totals["n_total"].alias("n_total"),
        )
        n_below = F.col("_start") + _cumulative_counts(["_part"], "value")["n_below"]
        with_offsets = sliced.join(slice_offsets, "_part")
        return with_offsets.select(
            *self.counts.columns, n_below.alias("n_below"), "n_total"
        )

    def _widest_group(self) -> int:
        return self.counts.groupBy(*self.by).count().agg(F.max("count")).first()[0]


def _cumulative_counts(partition_by: Sequence[str], order_by: str) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "n_below": F.sum("n_rows").over(running_window) - F.col("n_rows"),
        "n_total": F.sum("n_rows").over(full_window),
    }
