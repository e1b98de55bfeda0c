"""Key uniqueness checks, comparison of rows with duplicate keys, and deduplication."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwright.errors import DuplicateKeyError
from gapwright.functions.missing import all_of
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import aggregate_per_column


def key_profile(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness statistics for ``key``.

    self_match_rows is the row count of a self-join on the key, derived from the per-key counts
    without running the join. Rows with a null in the key count only towards n_null_key_rows.
    """
    is_key_complete = all_of(F.col(column).isNotNull() for column in key)
    rows_per_key = F.when(is_key_complete, F.col("_n_rows"))
    return (
        _count_rows_per_key(df, key)
        .agg(
            F.sum(F.when(~is_key_complete, F.col("_n_rows"))).alias("n_null_key_rows"),
            F.count(rows_per_key).alias("n_keys"),
            F.count_if(rows_per_key > 1).alias("n_repeated_keys"),
            F.max(rows_per_key).alias("max_rows_per_key"),
            F.sum(rows_per_key * rows_per_key).alias("self_match_rows"),
        )
        .fillna(0)
    )


def count_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count duplicates on ``columns``, returning n_rows, n_surplus (extra copies) and max_copies.

    Nulls compare equal. Rows are compared by a 128-bit digest, so only the digests are shuffled.
    """
    # Spark's hash skips nulls, so hash the null flags too to capture their positions.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    hashes = (
        F.xxhash64(F.lit(salt), *hash_inputs).alias(salt) for salt in ("upper", "lower")
    )
    digests = df.select(*hashes)
    n_copies = F.col("_n_rows")
    return _count_rows_per_key(digests, digests.columns).agg(
        F.zeroifnull(F.sum(n_copies)).alias("n_rows"),
        F.zeroifnull(F.sum(n_copies - 1)).alias("n_surplus"),
        F.zeroifnull(F.max(n_copies)).alias("max_copies"),
    )


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example duplicate if ``key`` is not unique."""
    if (
        duplicate := _count_rows_per_key(df, key)
        .filter(F.col("_n_rows") > 1)
        .select(*key)
        .first()
    ):
        raise DuplicateKeyError(f"several rows have the key {duplicate.asDict()}")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key``, keeping the latest row according to ``order``.

    For this kind of window, Spark keeps one row per key in each task before shuffling, so skewed
    keys cost no more than any other.
    """
    # Lead with a hash so that Spark's cheap 8-byte sort prefix comparison can distinguish keys.
    latest_first_window = Window.partitionBy("_hash", *key).orderBy(*map(F.desc, order))
    hashed = df.withColumn("_hash", F.xxhash64(*key))
    ranked = hashed.withColumn("_no", F.row_number().over(latest_first_window))
    return ranked.filter(F.col("_no") == 1).drop("_hash", "_no")


def count_duplicate_key_changes(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare the first and last row of each duplicate key, per group and column_name.

    Of the n_repeated keys, n_supplied went from null to non-null, n_withdrawn from non-null to
    null, and n_corrected from one value to another. The ``by`` columns must be part of ``key``.
    """
    duplicate_keys = Lookup(
        _count_rows_per_key(df, key).filter(F.col("_n_rows") > 1), key, match_nulls=True
    )
    duplicate_rows = duplicate_keys.attach(df).filter(F.col("_n_rows").isNotNull())
    values = F.struct(*columns)
    sort_key = F.struct(*order)
    first_and_last = duplicate_rows.groupBy(*key).agg(
        F.min_by(values, sort_key).alias("_first"),
        F.max_by(values, sort_key).alias("_last"),
    )

    def build_aggregates(column: str) -> dict[str, Column]:
        first = F.col("_first")[column]
        last = F.col("_last")[column]
        return {
            "n_repeated": F.count("*"),
            "n_supplied": F.count_if(first.isNull() & last.isNotNull()),
            "n_withdrawn": F.count_if(first.isNotNull() & last.isNull()),
            "n_corrected": F.count_if(first != last),
        }

    return aggregate_per_column(first_and_last, columns, build_aggregates, by)


def _count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.count("*").alias("_n_rows"))


def build_key_hasher(df: DataFrame, columns: Sequence[str]) -> Callable[[str], Column]:
    """Return a 64-bit hash function with no collisions among the strings in ``columns``.

    The hashes can be shuffled instead of the strings. A second hash detects collisions, in which
    case the next salt is tried.
    """
    strings = df.select(F.explode(F.array(*columns)).alias("text"))
    check_hash = _salted_hash(0, "text")
    for salt in count(1):
        hasher = partial(_salted_hash, salt)
        keys = strings.groupBy(hasher("text")).agg(
            (F.min(check_hash) < F.max(check_hash)).alias("collide")
        )
        if not keys.filter("collide").count():
            return hasher


def _salted_hash(salt: int, column: str) -> Column:
    return F.xxhash64(F.lit(salt), column)
