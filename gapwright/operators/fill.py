"""Impute missing values from constants, group statistics and history. No rows are added or dropped.

Each fill adds an audit column: either n_filled, the number of values imputed in a row, or
filled_from, the source of a row's value.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from gapwright.functions.missing import (
    MissingKind,
    count_true,
    finite_or_null,
    is_missing,
)
from gapwright.operators.distribution import Distribution
from gapwright.operators.frequency import modes
from gapwright.operators.lookup import Lookup
from gapwright.operators.quantiles import quantiles_from_distribution
from gapwright.operators.reshape import alias_all

Constant = str | bool | int | float


def fill_missing(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Fill each null or NaN with its column's replacement, if non-null, and add n_filled.

    If ``df`` already has n_filled from a previous fill, that count is incremented.
    """
    should_fill = {
        name: is_missing(df, name) & value.isNotNull()
        for name, value in replacements.items()
    }
    filled = {
        name: F.when(should_fill[name], value).otherwise(F.col(name))
        for name, value in replacements.items()
    }
    previous_count = F.col("n_filled") if "n_filled" in df.columns else F.lit(0)
    return df.withColumns(
        {**filled, "n_filled": previous_count + count_true(should_fill.values())}
    )


def fill_from_first_available(
    df: DataFrame,
    column: str,
    sources: Mapping[str, Column],
    kinds: MissingKind = MissingKind.GAP,
) -> DataFrame:
    """Fill ``column`` from the first non-null source, and record that source in filled_from.

    Existing values are labelled 'given'. If every source is null, the value is null and
    filled_from is 'none'.
    """
    candidates = {
        "given": F.when(~is_missing(df, column, kinds), F.col(column)),
        **sources,
    }
    labels = (
        F.when(candidate.isNotNull(), label) for label, candidate in candidates.items()
    )
    return df.withColumns(
        {
            column: F.coalesce(*candidates.values()),
            "filled_from": F.coalesce(*labels, F.lit("none")),
        }
    )


def fill_with_constants(df: DataFrame, constants: Mapping[str, Constant]) -> DataFrame:
    """Fill each column's missing values with a constant.

    Unlike ``fillna``, this raises on a type mismatch instead of skipping the column, and widens an
    integer column to double instead of truncating a fractional constant.
    """
    for column, constant in constants.items():
        _require_compatible_type(df.schema[column], constant)
    return fill_missing(
        df, {column: F.lit(constant) for column, constant in constants.items()}
    )


def finite_mean(df: DataFrame, column: str) -> float | None:
    """Return the mean of a column's finite values, or None if there are none."""
    return df.agg(F.avg(finite_or_null(column))).first()[0]


def fill_with_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill missing values with the mean of the column's finite values, if there are any."""
    return fill_missing(df, {column: F.lit(finite_mean(df, column)).cast("double")})


def fill_with_mode(
    df: DataFrame, column: str, if_null_leads: Constant | None = None
) -> DataFrame:
    """Fill missing values with the mode, breaking ties by the smallest value.

    If given, ``if_null_leads`` is used instead when missing values outnumber the mode.
    """
    values = df.select(F.when(~is_missing(df, column), F.col(column)).alias(column))
    stats = modes(values, column).first()
    use_fallback = (
        if_null_leads is not None and stats.n_rows - stats.n_known > stats.n_mode
    )
    return fill_missing(
        df, {column: F.lit(if_null_leads if use_fallback else stats.mode)}
    )


def fill_with_group_means(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fill missing values in ``columns`` with the group mean, or null if the group has none."""
    means = {f"_mean_{column}": F.avg(finite_or_null(column)) for column in columns}
    joined = Lookup(df.groupBy(*by).agg(*alias_all(means)), by).attach(df)
    joined = joined.withColumns(
        {column: F.nanvl(column, F.lit(None)) for column in columns}
    )
    return fill_missing(joined, dict(zip(columns, map(F.col, means)))).drop(*means)


def fill_with_group_mode(
    df: DataFrame, column: str, by: str, last_resort: Constant
) -> DataFrame:
    """Fill missing or blank values with the group mode, then the overall mode, then a constant.

    filled_from is 'given', the ``by`` column name, 'overall' or 'constant'.
    """
    non_missing = df.filter(~is_missing(df, column, MissingKind.ANY))
    values = non_missing.select(by, column).toDF("_group", "value")
    group_modes = modes(values, "value", ["_group"]).select(
        "_group", F.col("mode").alias("_fill")
    )
    lookup = Lookup(group_modes, ["_group"])
    overall_mode = modes(values, "value").select("mode").scalar()
    sources = {
        by: F.col("_fill"),
        "overall": overall_mode,
        "constant": F.lit(last_resort),
    }
    return fill_from_first_available(
        lookup.attach(df, [F.col(by)]), column, sources, MissingKind.ANY
    ).drop("_fill")


def fill_with_group_median(df: DataFrame, column: str, by: str) -> DataFrame:
    """Fill missing values with the exact group median, falling back to the overall median.

    The column becomes a double. filled_from is 'given', the ``by`` column name, 'overall' or
    'none'.
    """
    group_dist = Distribution(
        df.select(by, column).toDF("_group", "value"), "value", ["_group"]
    )
    lookup = Lookup(
        quantiles_from_distribution(group_dist, {"_fill": 0.5}).select(
            "_group", "_fill"
        ),
        ["_group"],
    )
    overall_dist = Distribution(group_dist.counts, "value", weight="n_rows")
    overall_median = (
        quantiles_from_distribution(overall_dist, {"median": 0.5}).first().median
    )
    sources = {by: F.col("_fill"), "overall": F.lit(overall_median)}
    return fill_from_first_available(
        lookup.attach(df, [F.col(by)]), column, sources
    ).drop("_fill")


def fill_from_history(
    df: DataFrame, column: str, entity: str, period: str
) -> DataFrame:
    """Fill missing values from other rows of the same entity; the column becomes a double.

    Uses the entity's mean for that period ('same_period'). Otherwise, it interpolates linearly
    between the nearest earlier and later periods with a value ('between') or, if only one exists,
    uses that period's mean ('nearest'). filled_from is one of those labels, 'given' or 'none'.
    """
    period_means = (
        df.dropna(subset=[entity, period])
        .groupBy(entity, period)
        .agg(
            F.avg(finite_or_null(column)).alias("_own"),
            F.bool_or(is_missing(df, column)).alias("_lacks"),
        )
    )
    current_period = F.col(period).cast("double")
    point = F.when(
        F.isnotnull("_own"),
        F.struct(current_period.alias("at"), F.col("_own").alias("value")),
    )

    def get_last_known_point(order: Column) -> Column:
        # The window is small: each entity is already aggregated to one row per period.
        entity_window = Window.partitionBy(entity).orderBy(order)
        preceding_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(point, ignorenulls=True).over(preceding_window)

    before, after = F.col("_before"), F.col("_after")
    fraction = (current_period - before.at) / (after.at - before.at)
    candidates = {
        "_same_period": F.col("_own"),
        "_between": before.value + (after.value - before.value) * fraction,
        "_nearest": F.coalesce(before.value, after.value),
    }
    neighbours = {
        "_before": get_last_known_point(F.asc(period)),
        "_after": get_last_known_point(F.desc(period)),
    }
    fill_values = (
        period_means.withColumns(neighbours)
        .filter("_lacks")
        .select(entity, period, *alias_all(candidates))
    )
    joined = Lookup(fill_values, [entity, period]).attach(df)
    sources = {name.removeprefix("_"): F.col(name) for name in candidates}
    return fill_from_first_available(joined, column, sources).drop(*candidates)


def _require_compatible_type(field: StructField, constant: Constant) -> None:
    if constant is None or (isinstance(constant, float) and math.isnan(constant)):
        raise ValueError(f"the constant for {field.name} is itself missing")
    if isinstance(constant, bool):
        is_compatible = isinstance(field.dataType, BooleanType)
    elif isinstance(constant, (int, float)):
        is_compatible = isinstance(field.dataType, NumericType)
    else:
        is_compatible = isinstance(constant, str) and isinstance(
            field.dataType, StringType
        )
    if not is_compatible:
        raise TypeError(
            f"{constant!r} does not fit {field.name} ({field.dataType.simpleString()})"
        )
