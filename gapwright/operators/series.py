"""Operations on wide-format time series with one column per year.

``years`` maps column names to years, in ascending order. Each row holds a complete series, so
adjacent observations are found within the row and no window or shuffle is needed.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import finite_or_null, is_finite
from gapwright.functions.sql import constant_array
from gapwright.operators.reshape import alias_all

# A value above or below its row's median by at least this factor is flagged as a decimal shift.
DECIMAL_SHIFT_FACTOR = 5
# Minimum number of values in a row needed to identify which one is the outlier.
MIN_VALUES_TO_COMPARE = 3


def yearly_changes(
    df: DataFrame, years: Mapping[str, int], keep: Sequence[str]
) -> DataFrame:
    """Return one row per finite value, with its year and change since the previous observation."""
    change = F.col("value") - F.col("previous_value")
    return _unpivot_with_neighbours(df, years, keep).select(
        *keep,
        "year",
        "value",
        "previous_year",
        change.alias("change"),
        (change / (F.col("year") - F.col("previous_year"))).alias("change_per_year"),
        F.try_divide(change, "previous_value").alias("relative_change"),
    )


def interpolate_years(
    df: DataFrame, years: Mapping[str, int], keep: Sequence[str]
) -> DataFrame:
    """Return one row per year column, from each series' first finite value to its last.

    Missing values are linearly interpolated by calendar year between the adjacent observations
    and flagged as interpolated.
    """
    # Each observation emits its own row plus one per missing value since the previous observation.
    fill_indices = F.sequence(F.coalesce(F.col("previous_place") + 1, "place"), "place")
    points = _unpivot_with_neighbours(df, years, keep).withColumn(
        "bridged_place", F.explode(fill_indices)
    )
    year = _year_at(years, "bridged_place")
    interpolated = _interpolate_from_previous(F.col("year"), F.col("value"), at=year)
    is_gap = F.col("bridged_place") != F.col("place")
    return points.select(
        *keep,
        year.alias("year"),
        F.when(is_gap, interpolated).otherwise(F.col("value")).alias("value"),
        is_gap.alias("interpolated"),
    )


def estimate_from_neighbours(
    df: DataFrame, years: Mapping[str, int], keep: Sequence[str]
) -> DataFrame:
    """Return year, value, previous_value and ``on_line`` for each finite value between two others.

    ``on_line`` is the estimate that ``interpolate_years`` would produce if the value were missing.
    """
    interior = _unpivot_with_neighbours(df, years, keep).dropna(
        subset=["previous_year", "next_year"]
    )
    interpolated = _interpolate_from_previous(
        F.col("next_year"), F.col("next_value"), at=F.col("year")
    )
    return interior.select(
        *keep, "year", "value", "previous_value", interpolated.alias("on_line")
    )


def trend_slopes(
    df: DataFrame, years: Mapping[str, int], by: Sequence[str]
) -> DataFrame:
    """Return each group's first and last observations and its yearly regression slope.

    Values are first averaged per group and year. Groups with under two observed years are dropped.
    """
    means = F.array(*(F.avg(finite_or_null(column)) for column in years)).alias("means")
    yearly_means = (
        df.groupBy(*by)
        .agg(means)
        .select(*by, F.posexplode("means").alias("place", "value"))
    )
    points = yearly_means.filter(F.col("value").isNotNull()).withColumn(
        "year", _year_at(years, "place")
    )
    trends = points.groupBy(*by).agg(
        F.count("*").cast("int").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_figure"),
        F.max_by("value", "year").alias("last_figure"),
        F.regr_slope("value", "year").alias("slope"),
    )
    return trends.filter(F.col("n_years") >= 2)


def row_median(years: Mapping[str, int]) -> Column:
    """Return the lower median of a row's finite, positive values, or null if there are too few."""
    values = F.array(*years).cast("array<double>")
    valid_values = F.sort_array(
        F.filter(values, lambda value: (value > 0) & (value < math.inf))
    )

    def lower_median(sorted_values: Column) -> Column:
        middle = F.get(sorted_values, ((F.size(sorted_values) - 1) / 2).cast("int"))
        return F.when(F.size(sorted_values) >= MIN_VALUES_TO_COMPARE, middle)

    return F.transform(F.array(valid_values), lower_median)[0]


def is_decimal_shifted(value: Column, median: Column) -> Column:
    """Check if a finite, positive value is far above or below its ``row_median``; never null."""
    is_outlier = (value >= DECIMAL_SHIFT_FACTOR * median) | (
        DECIMAL_SHIFT_FACTOR * value <= median
    )
    return ((value > 0) & (value < math.inf) & is_outlier).eqNullSafe(True)


def find_decimal_shifts(
    df: DataFrame, years: Mapping[str, int], keep: Sequence[str]
) -> DataFrame:
    """Return one row per value whose decimal point appears misplaced relative to its series.

    Only finite, positive values are considered. row_median is their lower median, and
    ``suggestion`` is the value scaled by the power of ten that brings it closest to that median.
    """
    values = F.array(*years).cast("array<double>")
    value = F.col("value")
    median = F.col("row_median")
    shifted = (
        df.select(
            *keep, values.alias("_figures"), row_median(years).alias("row_median")
        )
        .select(
            *keep, "row_median", F.posexplode_outer("_figures").alias("place", "value")
        )
        .filter(is_decimal_shifted(value, median))
    )
    suggestion = value / F.pow(10, F.round(F.log10(value / median)))
    year = _year_at(years, "place").alias("year")
    return shifted.select(
        *keep, year, "value", "row_median", suggestion.alias("suggestion")
    )


def latest_non_null(years: Mapping[str, int], as_of: Column) -> Column:
    """Return a row's latest non-null value in or before the year ``as_of``."""
    newest_first = reversed(list(years.items()))
    return F.coalesce(
        *(F.when(as_of >= year, F.col(column)) for column, year in newest_first)
    )


def _unpivot_with_neighbours(
    df: DataFrame, years: Mapping[str, int], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per finite value, with its index, year and adjacent observations."""
    indices = (
        F.when(is_finite(column), i).otherwise(-1) for i, column in enumerate(years)
    )
    series = {
        "_places": F.array_remove(F.array(*indices), -1),
        "_values": F.array(*years).cast("array<double>"),
    }
    # With a plain posexplode, Spark would evaluate each array again to filter out empty ones.
    points = (
        df.select(*keep, *alias_all(series))
        .select("*", F.posexplode_outer("_places").alias("_no", "place"))
        .filter(F.col("place").isNotNull())
        .withColumn("previous_place", F.get("_places", F.col("_no") - 1))
        .withColumn("next_place", F.get("_places", F.col("_no") + 1))
    )
    output_columns = {
        "year": _year_at(years, "place"),
        "value": F.get("_values", "place"),
        "previous_year": _year_at(years, "previous_place"),
        "previous_value": F.get("_values", "previous_place"),
        "next_year": _year_at(years, "next_place"),
        "next_value": F.get("_values", "next_place"),
    }
    return points.select(*keep, "place", "previous_place", *alias_all(output_columns))


def _interpolate_from_previous(to_year: Column, to_value: Column, at: Column) -> Column:
    """Linearly interpolate at year ``at`` between the previous observation and the given point."""
    from_year = F.col("previous_year")
    from_value = F.col("previous_value")
    return from_value + (to_value - from_value) * (
        (at - from_year) / (to_year - from_year)
    )


def _year_at(years: Mapping[str, int], index_column: str) -> Column:
    return F.get(constant_array(years.values(), "int"), index_column)
