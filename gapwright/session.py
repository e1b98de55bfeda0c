"""Helpers for building a Spark session and running concurrent actions on it."""

import operator
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site per expression is slow for plans over dozens of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders force every stream and cached table to recompile generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "gapwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``.

    The master, shuffle partition count and storage credentials come from the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool, so their Spark jobs share the executors.

    Results keep the order of ``items``. Exceptions are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently and return their results in order."""
    return map_concurrently(spark, operator.call, actions)


def map_by_key(
    spark: SparkSession, action: Callable[[Item], Result], keys: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` concurrently on each distinct key and return the results by key."""
    distinct_keys = list(dict.fromkeys(keys))
    return dict(zip(distinct_keys, map_concurrently(spark, action, distinct_keys)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in memory or on disk within the block; lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
