"""Distribution drift between consecutive periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwright.operators.distribution import Distribution
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import unpivot_finite_values


def period_drift(df: DataFrame, columns: Sequence[str], period: str) -> DataFrame:
    """Compare each column's finite values in a period with those in its previous_period.

    Returns n_values, mean, mean_change and ``distance``, the Kolmogorov-Smirnov statistic: the
    maximum difference between the two empirical CDFs, from 0 (identical) to 1 (no overlap).
    """
    group_key = ["column_name", period]
    unpivoted = unpivot_finite_values(df.dropna(subset=period), columns, keep=[period])
    counts = Distribution(unpivoted, "value", group_key).counts
    period_stats = Lookup(_summarize_periods(counts, period), group_key)

    # Each value's share is added to its own period and subtracted from the next, so the running
    # total within a period is the difference between the two CDFs.
    share = F.col("n_rows") / F.col("n_values")
    signed_shares = F.stack(F.lit(2), period, share, "next_period", -share).alias(
        period, "share"
    )
    shares = period_stats.attach(counts).select("column_name", "value", signed_shares)
    cdf_diffs = Distribution(shares, "value", group_key, weight="share").cumulative()
    ks_statistic = F.max(F.abs(F.col("n_below") + F.col("n_rows"))).alias("distance")
    comparable_periods = period_stats.table.dropna(subset="previous_period").drop(
        "next_period"
    )
    return comparable_periods.join(
        cdf_diffs.groupBy(*group_key).agg(ks_statistic), group_key
    )


def _summarize_periods(counts: DataFrame, period: str) -> DataFrame:
    n_values = F.sum("n_rows")
    mean = F.sum(F.col("value") * F.col("n_rows")) / n_values
    period_window = Window.partitionBy("column_name").orderBy(period)
    return (
        counts.groupBy("column_name", period)
        .agg(n_values.alias("n_values"), mean.alias("mean"))
        .withColumns(
            {
                "previous_period": F.lag(period).over(period_window),
                "next_period": F.lead(period).over(period_window),
                "mean_change": F.col("mean") - F.lag("mean").over(period_window),
            }
        )
    )
