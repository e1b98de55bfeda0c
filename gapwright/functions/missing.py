"""Type-aware expressions for detecting missing values."""

import operator
from collections.abc import Iterable
from enum import Flag
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from gapwright.functions.sql import quoted


class MissingKind(Flag):
    """Kinds of missing value. Combine flags with ``|``."""

    NULL = 1
    EMPTY = 2
    BLANK = 4
    NAN = 8

    GAP = NULL | NAN
    ANY = NULL | EMPTY | BLANK | NAN


# SQL predicate and applicable data types for each kind. Blank means one or more spaces.
_MISSING_PREDICATES = {
    MissingKind.NULL: ("{value} IS NULL", DataType),
    MissingKind.EMPTY: ("{value} <=> ''", StringType),
    MissingKind.BLANK: ("(trim({value}) <=> '' AND NOT {value} <=> '')", StringType),
    MissingKind.NAN: ("isnan({value})", (FloatType, DoubleType)),
}


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; return true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row. The conditions must not be null."""
    return reduce(
        operator.add, [condition.cast("int") for condition in conditions] or [F.lit(0)]
    )


def is_missing(
    df: DataFrame, column: str, kinds: MissingKind = MissingKind.GAP
) -> Column:
    """Return true if ``column`` matches any of the missing-value ``kinds``; never null.

    NaN checks apply only to floating-point columns and empty or blank checks only to strings. This
    avoids casts that could fail, and the string 'NaN' is not treated as missing.
    """
    return any_missing(df, [column], kinds)


def any_missing(
    df: DataFrame, columns: Iterable[str], kinds: MissingKind = MissingKind.GAP
) -> Column:
    """Return true if any of the ``columns`` has a missing value."""
    return F.expr(
        " OR ".join(_missing_predicate_sql(df, column, kinds) for column in columns)
        or "false"
    )


def count_missing(
    df: DataFrame, columns: Iterable[str], kinds: MissingKind = MissingKind.GAP
) -> Column:
    """Count the missing values across ``columns`` in each row."""
    indicators = (
        f"int({_missing_predicate_sql(df, column, kinds)})" for column in columns
    )
    return F.expr(" + ".join(indicators) or "0")


def is_finite(column: str) -> Column:
    """Return true if a numeric column is not null, NaN or infinite; never null."""
    return all_finite([column])


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if all the numeric ``columns`` are finite."""
    return F.expr(" AND ".join(map(_finite_predicate_sql, columns)) or "true")


def finite_or_null(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    value_sql = f"double({quoted(column)})"
    return F.expr(f"if(abs({value_sql}) < double('inf'), {value_sql}, NULL)")


def finite_mask(columns: Iterable[str]) -> Column:
    """Build a bit string over the numeric ``columns``: '1' for a finite value, '0' otherwise."""
    bits = (f"if({_finite_predicate_sql(column)}, '1', '0')" for column in columns)
    return F.expr(f"concat({', '.join(bits)})")


def _missing_predicate_sql(df: DataFrame, column: str, kinds: MissingKind) -> str:
    data_type = df.schema[column].dataType
    predicates = (
        predicate
        for predicate, types in map(_MISSING_PREDICATES.get, kinds)
        if isinstance(data_type, types)
    )
    return " OR ".join(predicates).format(value=quoted(column)) or "false"


def _finite_predicate_sql(column: str) -> str:
    # Spark orders NaN above infinity, so a range predicate excludes both and allows Parquet pushdown.
    value_sql = quoted(column)
    return f"{value_sql} IS NOT NULL AND {value_sql} > double('-inf') AND {value_sql} < double('inf')"
