"""Fill missing values from repair tables, joining on a unique key to prevent row fan-out."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.operators.fill import fill_missing
from gapwright.operators.keys import require_unique
from gapwright.operators.lookup import Lookup


def apply_repairs(
    df: DataFrame,
    repairs: DataFrame,
    join_keys: Sequence[str],
    on: Sequence[Column] | None = None,
) -> DataFrame:
    """Fill missing values in ``df`` from the same-named columns of ``repairs`` and add n_filled.

    Existing values are never overwritten. Raises ``DuplicateKeyError`` unless ``repairs`` is unique
    on ``join_keys``. Use ``on`` to supply key expressions if the keys in ``df`` need cleaning.
    """
    aliases = {
        column: f"_offer_{column}"
        for column in repairs.columns
        if column not in join_keys
    }
    lookup = Lookup(repairs.withColumnsRenamed(aliases), join_keys)
    require_unique(lookup.table, join_keys)
    replacements = {column: F.col(alias) for column, alias in aliases.items()}
    return fill_missing(lookup.attach(df, on), replacements).drop(*aliases.values())


def resolve_source_conflicts(
    candidates: DataFrame,
    keys: Sequence[str],
    value_column: str,
    source_column: str,
    source_priority: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Select one value per key, preferring sources listed earlier in ``source_priority``.

    A source with conflicting values for a key is ignored for that key. Returns the resolved
    values, and the conflicts with their lowest and highest values.
    """
    value_ranges = (
        candidates.filter(F.col(source_column).isin(*source_priority))
        .groupBy(*keys, source_column)
        .agg(F.min(value_column).alias("lowest"), F.max(value_column).alias("highest"))
    )
    is_consistent = F.col("lowest") == F.col("highest")
    source_rank = F.array_position(F.lit(list(source_priority)), F.col(source_column))
    resolved = (
        value_ranges.filter(is_consistent)
        .groupBy(*keys)
        .agg(F.min_by("lowest", source_rank).alias(value_column))
    )
    return resolved, value_ranges.filter(~is_consistent)
