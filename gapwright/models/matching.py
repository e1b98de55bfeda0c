"""Predictive mean matching: impute a missing value with an observed value from a similar row.

A regression can predict impossible values, such as a negative rank, so it is used here only to
measure similarity. Each missing value is copied from its donor: the row with an observed value
whose prediction is nearest.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapwright.functions.missing import finite_or_null, is_finite, is_missing
from gapwright.models.linear import fit_linear
from gapwright.operators.fill import fill_missing
from gapwright.operators.lookup import Lookup
from gapwright.operators.slices import with_range_slices
from gapwright.storage.workspace import materialize_with_metrics


def fill_with_matches(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Impute ``target`` by predictive mean matching on ``features``, and add n_filled."""
    scored_df = df.withColumn("_predicted", fit_linear(df, target, features).predict())
    return fill_from_nearest(scored_df, target, "_predicted").drop("_predicted")


def fill_from_nearest(df: DataFrame, column: str, score_col: str) -> DataFrame:
    """Impute ``column`` from the nearest row by ``score_col`` with a finite value; add n_filled.

    Ties go to the smallest donor value. Donors are found as neighbours among the sorted distinct
    scores, which avoids pairwise row comparisons.
    """
    observed = F.when(is_finite(column), F.col(column))
    by_score = df.filter(is_finite(score_col)).groupBy(
        finite_or_null(score_col).alias("value")
    )
    has_missing = F.bool_or(is_missing(df, column))
    points, metrics = materialize_with_metrics(
        by_score.agg(F.min(observed).alias("known"), has_missing.alias("lacks")),
        n_points=F.count("*"),
    )

    def build_candidate(donor: str) -> Column:
        distance = F.abs(F.col(donor)["value"] - F.col("value")).alias("distance")
        return F.when(
            F.isnotnull(donor), F.struct(distance, F.col(donor)["known"].alias("known"))
        )

    nearest = F.least(build_candidate("below"), build_candidate("above"))[
        "known"
    ].alias("_donated")
    recipients = _with_nearest_donors(
        with_range_slices(points, metrics["n_points"])
    ).filter("lacks")
    matched_df = Lookup(recipients.select("value", nearest), ["value"]).attach(
        df, on=[finite_or_null(score_col)]
    )
    return fill_missing(matched_df, {column: F.col("_donated")}).drop("_donated")


def _with_nearest_donors(points: DataFrame) -> DataFrame:
    """Add each point's nearest donor at or ``below`` it, and at or ``above`` it.

    Falls back to the boundary donors of other slices when the point's own slice has none.
    """
    donor = F.when(F.isnotnull("known"), F.struct("value", "known"))

    def last_non_null(
        window: WindowSpec, candidate: Column | str, frame_end: int
    ) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.last(candidate, ignorenulls=True).over(frame)

    def find_donor_in_slice(order: Callable[[str], Column]) -> Column:
        return last_non_null(
            Window.partitionBy("_slice").orderBy(order("value")), donor, frame_end=0
        )

    # The unpartitioned windows and the broadcast are both bounded by the number of slices.
    bounds = points.groupBy("_slice").agg(
        F.min(donor).alias("lowest"), F.max(donor).alias("highest")
    )
    fallback_donors = bounds.select(
        "_slice",
        last_non_null(Window.orderBy("_slice"), "highest", frame_end=-1).alias("below"),
        last_non_null(Window.orderBy(F.desc("_slice")), "lowest", frame_end=-1).alias(
            "above"
        ),
    )
    return points.join(F.broadcast(fallback_donors), "_slice").withColumns(
        {
            "below": F.coalesce(find_donor_in_slice(F.asc), "below"),
            "above": F.coalesce(find_donor_in_slice(F.desc), "above"),
        }
    )
