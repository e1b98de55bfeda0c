"""A Parquet table with one current row per key, for jobs and streams that upsert."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapwright.operators.keys import latest_per_key
from gapwright.operators.lookup import null_safe_join_condition
from gapwright.operators.reshape import union_tables
from gapwright.storage.location import Location
from gapwright.storage.workspace import (
    release_materialized,
    materialize,
    create_literal_df,
)

log = logging.getLogger(__name__)


class KeyedTable:
    """A merge-on-read table of versioned Parquet directories. A key's latest version is current.

    An upsert writes only the changed rows to a new delta directory, which becomes visible once
    Spark marks it complete. An interrupted write therefore leaves the previous version readable.
    After ``fold_after`` directories, the next upsert compacts the table into a full snapshot and
    older directories are no longer read. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_after: int = 16,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema
        self._key = key
        self._fold_after = fold_after

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._overlay([self._read_folder(name) for name in self._live_folders()])

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows in ``changes_df``, whose keys must be unique.

        Streams pass their batch ID as ``version``, which makes replaying a batch idempotent.
        """
        active_dirs = self._live_folders()
        next_version = int(active_dirs[-1].partition("-")[0]) + 1 if active_dirs else 0
        version = next_version if version is None else version
        output_df = changes_df.select(*self._schema.names)
        if version < next_version:
            log.info("%s already holds version %d", self._folder.path, version)
            # A stateful stream only commits its state once the whole batch has been consumed.
            output_df.write.format("noop").mode("append").save()
            return
        version_type = "changes" if 0 < len(active_dirs) < self._fold_after else "full"
        deltas_to_compact = (
            [materialize(output_df)] if active_dirs and version_type == "full" else []
        )
        if deltas_to_compact:
            output_df = self._overlay(
                [*map(self._read_folder, active_dirs), *deltas_to_compact]
            )
        output_df.write.mode("overwrite").parquet(
            f"{self._folder.path}/{version:010d}-{version_type}"
        )
        release_materialized(*deltas_to_compact)

    def _live_folders(self) -> list[str]:
        """List the latest committed snapshot and the committed deltas after it, oldest first."""
        active_dirs = []
        for name in reversed(self._folder.names()):
            if (self._folder / name).is_complete():
                active_dirs.append(name)
                if name.endswith("-full"):
                    break
        return active_dirs[::-1]

    def _read_folder(self, name: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder.path}/{name}"
        )

    def _overlay(self, version_dfs: Sequence[DataFrame]) -> DataFrame:
        if not version_dfs:
            return create_literal_df(self._spark, [], self._schema.toDDL())
        snapshot_df, *delta_dfs = version_dfs
        if not delta_dfs:
            return snapshot_df
        changes_df = union_tables(
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(delta_dfs)
        )
        latest_changes_df = latest_per_key(changes_df, self._key, ["_layer"]).drop(
            "_layer"
        )
        # While the deltas are small, Spark broadcasts their keys and avoids shuffling the snapshot.
        key_aliases = [f"_changed{index}" for index in range(len(self._key))]
        changed_keys_df = changes_df.select(*self._key).toDF(*key_aliases)
        unchanged_df = snapshot_df.join(
            changed_keys_df,
            null_safe_join_condition(map(F.col, self._key), key_aliases),
            "left_anti",
        )
        return unchanged_df.unionByName(latest_changes_df)
