"""Many-to-one lookup joins, used for group fills, ranks, patches and name mappings."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from gapwright.functions.missing import all_of
from gapwright.functions.splits import DEFAULT_SEED
from gapwright.functions.sql import quoted
from gapwright.settings import BROADCAST_BYTES, HOT_KEYS
from gapwright.storage.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Fraction of rows sampled to detect hot keys; enough to catch any key that could overload a task.
_SAMPLE_FRACTION = 0.01


class Lookup:
    """A table with one row per key, materialized once for joining to larger tables.

    Its size is measured during the write. A small lookup is broadcast. For a large one, only the
    entries for hot keys are broadcast, and the remaining rows use a sort-merge join, so key skew
    cannot overload a task.
    """

    def __init__(
        self,
        table: DataFrame,
        key: Sequence[str],
        match_nulls: bool = False,
        **metrics: Column,
    ):
        """``table`` must be unique on ``key``. Null keys match only if ``match_nulls`` is set.

        ``metrics`` are extra aggregates computed during the write and exposed in ``measured``.
        """
        n_bytes = F.zeroifnull(F.sum(_estimate_row_bytes(table.schema)))
        self.table, self.measured = materialize_with_metrics(
            table, n_bytes=n_bytes, **metrics
        )
        self.is_small = self.measured["n_bytes"] <= BROADCAST_BYTES.of(
            table.sparkSession
        )
        self.join_method = "broadcast" if self.is_small else "merge"
        self._key = list(key)
        self._match_nulls = match_nulls

    def attach(self, df: DataFrame, on: Sequence[Column] | None = None) -> DataFrame:
        """Left join the lookup's non-key columns onto ``df``, preserving its row count.

        ``on`` gives the join key expressions and defaults to the lookup's key column names.
        Unless the lookup ``is_small``, ``df`` is scanned three times, first to find its hot keys.
        """
        join_keys = list(on or map(F.col, self._key))
        key_aliases = [f"_key{i}" for i in range(len(self._key))]
        entries = self.table.withColumnsRenamed(dict(zip(self._key, key_aliases)))
        if not self._match_nulls:
            entries = entries.filter(all_of(map(F.isnotnull, key_aliases)))
        join_condition = null_safe_join_condition(join_keys, key_aliases)
        if self.is_small:
            return df.join(F.broadcast(entries), join_condition, "left").drop(
                *key_aliases
            )

        log.info(
            "shuffling for a lookup of %d bytes on %s",
            self.measured["n_bytes"],
            self._key,
        )
        hot_keys = F.broadcast(_find_hot_keys(df.select(*join_keys)))
        is_hot = null_safe_join_condition(join_keys, hot_keys.columns)
        hot_entries = entries.join(
            hot_keys,
            null_safe_join_condition(map(F.col, key_aliases), hot_keys.columns),
            "left_semi",
        )
        broadcast_joined = df.join(hot_keys, is_hot, "left_semi").join(
            F.broadcast(hot_entries), join_condition, "left"
        )
        merge_joined = df.join(hot_keys, is_hot, "left_anti").join(
            entries.hint("merge"), join_condition, "left"
        )
        return merge_joined.unionByName(broadcast_joined).drop(*key_aliases)

    def matched(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the lookup (semi join). Assumes no hot keys in ``df``."""
        return self._filtered(df, "left_semi")

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the lookup (anti join). Assumes no hot keys in ``df``."""
        return self._filtered(df, "left_anti")

    def attach_for_reuse(
        self, df: DataFrame, on: Sequence[Column] | None = None
    ) -> DataFrame:
        """Call ``attach`` and materialize the result for reuse if the join requires a shuffle."""
        joined = self.attach(df, on)
        return joined if self.is_small else materialize(joined)

    def _filtered(self, df: DataFrame, how: str) -> DataFrame:
        entries = self.table.hint(self.join_method)
        return df.join(
            entries, [df[column] == entries[column] for column in self._key], how
        )


def null_safe_join_condition(keys: Iterable[Column], columns: Iterable[str]) -> Column:
    """Build a join condition that compares each key to its column using null-safe equality."""
    return all_of(
        key.eqNullSafe(F.col(name)) for key, name in zip(keys, columns, strict=True)
    )


def _find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return the most frequent keys in a sample, materialized so every join sees the same set."""
    key_aliases = [f"_hot{i}" for i in range(len(keys.columns))]
    counts = (
        keys.sample(_SAMPLE_FRACTION, DEFAULT_SEED)
        .toDF(*key_aliases)
        .groupBy(*key_aliases)
        .count()
    )
    hot_keys = counts.orderBy(F.desc("count")).limit(HOT_KEYS.of(keys.sparkSession))
    return materialize(hot_keys.drop("count"))


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate in-memory row size: 8 bytes per field, 16 of overhead, plus variable-length data."""
    size_exprs = [f"{8 * (len(schema) + 2)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"zeroifnull(octet_length({quoted(field.name)}))")
        elif isinstance(getattr(field.dataType, "elementType", None), NumericType):
            size_exprs.append(f"8L * zeroifnull(array_size({quoted(field.name)}))")
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested lookup column {field.name}")
    return F.expr(" + ".join(size_exprs))
