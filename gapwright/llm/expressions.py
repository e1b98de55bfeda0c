"""String and array column expressions that run in near-linear time in the row size."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element. Binding it to the variable
    of an enclosing lambda avoids the recomputation.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def floor_div(dividend: Column, divisor: int) -> Column:
    """Integer-divide a non-negative column without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def add_stride(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return let(
        values,
        lambda array: F.aggregate(binary_search_strides(array), array, add_stride),
    )


def binary_search_strides(array: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    exponents = F.sequence(F.length(F.bin(F.size(array))) - 1, F.lit(0), F.lit(-1))
    return F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )


def sorted_contains(sorted_array: Column, strides: Column, value: Column) -> Column:
    """Check whether an ascending array contains ``value``, using binary search.

    ``strides`` is the array's ``binary_search_strides``. Returns false if any input is null.
    """

    def advance(idx: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, idx + stride) <= value, idx + stride
        ).otherwise(idx)

    return (
        F.get(sorted_array, F.aggregate(strides, F.lit(-1), advance)) == value
    ).eqNullSafe(True)
