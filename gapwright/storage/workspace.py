"""Shared storage for intermediate tables.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive
executor loss, give Spark size statistics and support column pruning.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gapwright.errors import SharedStorageNotConfiguredError
from gapwright.session import map_by_key
from gapwright.storage.location import Location, ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Storage location of each DataFrame returned by ``materialize``.
_INTERMEDIATES: WeakKeyDictionary[DataFrame, tuple[ScratchFolder, uuid.UUID]] = (
    WeakKeyDictionary()
)
# Tables materialized by this thread during the current ``materialize_with_cleanup`` call.
_STEP_TABLES: ContextVar[list[DataFrame]] = ContextVar("step_tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the library's directory under the cluster's checkpoint directory.

    Only local mode, where the executor runs on this machine, falls back to a temporary directory.
    """
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if checkpoint_dir := configured_dir or spark.sparkContext.getCheckpointDir():
        return posixpath.join(checkpoint_dir, "gapwright")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise SharedStorageNotConfiguredError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="gapwright-")


@cache
def _scratch_folder(spark: SparkSession) -> ScratchFolder:
    return ScratchFolder(Location(spark, shared_folder(spark)))


def output_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return str(
        output_dir
        or posixpath.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, overwriting previous output, and return the written rows."""
    Location(df.sparkSession, path).require_replaceable("parquet", partition_by)
    return _write_and_reload(df, path, "overwrite", partition_by)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write several tables concurrently with ``write_table``, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    return map_by_key(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into an intermediate table that lasts until the application exits."""
    scratch_dir = _scratch_folder(df.sparkSession)
    table_id = uuid.uuid4()
    materialized_df = _write_and_reload(
        df, scratch_dir.table_path(table_id), "errorifexists"
    )
    _INTERMEDIATES[materialized_df] = scratch_dir, table_id
    _STEP_TABLES.get([]).append(materialized_df)
    return materialized_df


def materialize_with_cleanup(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate tables it created."""
    intermediates: list[DataFrame] = []
    token = _STEP_TABLES.set(intermediates)
    try:
        result_df = step()
    finally:
        _STEP_TABLES.reset(token)
    materialized_df = materialize(result_df)
    release_materialized(*(df for df in intermediates if df in _INTERMEDIATES))
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Do not read them again."""
    for df in dfs:
        scratch_dir, table_id = _INTERMEDIATES.pop(df)
        scratch_dir.remove_table(table_id)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get


def _write_and_reload(
    df: DataFrame, path: str, mode: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, mode, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame embedded in the query plan from a few rows, such as model coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
