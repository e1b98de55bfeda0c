"""Deterministic, hash-based train/test splits.

A row's assignment depends only on its key. Unlike ``randomSplit``, it is unaffected by input
order, partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_SPLIT_BUCKETS = 1_000_000


def assign_fold(key: str, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Hash each key uniformly to a fold from 0 to ``n_folds - 1``."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_folds)).cast("int")


def is_held_out(
    key: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Return true for a pseudorandom ``test_fraction`` of the keys."""
    return assign_fold(key, _SPLIT_BUCKETS, seed) < test_fraction * _SPLIT_BUCKETS


def is_held_out_md5(key: str, test_percent: int = 20) -> Column:
    """Return true for ``test_percent`` of the keys, using MD5 so other tools can reproduce it."""
    hash_prefix = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10)
    return hash_prefix.cast("bigint") % 100 >= 100 - test_percent


def train_test_label(held_out: Column) -> Column:
    """Label held-out rows 'test' and all others 'train'."""
    return F.when(held_out, "test").otherwise("train")
