"""Sources, sinks and the run loop shared by all streams."""

import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gapwright.errors import CheckpointMismatchError
from gapwright.operators.lookup import null_safe_join_condition
from gapwright.session import run_concurrently, session_settings
from gapwright.settings import STREAM_BATCH_BYTES, STREAM_INTERVAL_SECONDS
from gapwright.sources.catalog import Dataset
from gapwright.sources.datasets import load, locate_dataset
from gapwright.sources.keyed_table import KeyedTable
from gapwright.storage.location import Location
from gapwright.storage.workspace import (
    release_materialized,
    materialize,
    output_folder,
    create_literal_df,
)

BatchHandler = Callable[[DataFrame, int], None]

_STREAM_ID_FILE = "_stream_id.json"

# Without a watermark, state grows with the number of keys, so it is kept on disk, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's Parquet file or directory as a stream."""
    parent_dir, name = posixpath.split(locate_dataset(spark, data_dir, dataset).path)
    if not name.endswith(".parquet"):
        raise ValueError(f"streams follow Parquet input, not {name}")
    batch_bytes = STREAM_BATCH_BYTES.of(spark)
    reader = spark.readStream.schema(load(spark, data_dir, dataset).schema)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        f"{parent_dir}/{{{name}}}"
    )


class StreamRun:
    """Manages a stream's sinks, with tables and checkpoints under ``<output_dir>/<name>``."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self._spark = spark
        self.folder = f"{output_folder(spark, output_dir, 'stream')}/{name}"
        self._writers: dict[str, DataStreamWriter] = {}

    def path(self, name: str) -> str:
        """Return the path of the table or file ``name`` in the stream's output directory."""
        return f"{self.folder}/{name}"

    def append(self, df: DataFrame, table: str) -> None:
        """Register a Parquet append sink for ``df``. Its commit log ensures exactly-once output."""
        self._writers[table] = df.writeStream.format("parquet").option(
            "path", self.path(table)
        )

    def on_batch(self, df: DataFrame, table: str, handler: BatchHandler) -> None:
        """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent."""
        self._writers[table] = df.writeStream.outputMode("update").foreachBatch(handler)

    def on_first_deliveries(
        self, df: DataFrame, key: str, table: str, handler: BatchHandler
    ) -> None:
        """Like ``on_batch``, but deduplicate rows by ``key`` within and across micro-batches.

        Streaming deduplication shuffles all duplicates of a key to one task. Batch deduplication
        combines them before the shuffle, so it is used instead, with a table of earlier keys.
        """
        schema = df.select(
            F.col(key).alias("_seen"), F.lit(0).cast("bigint").alias("_in")
        ).schema

        def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
            seen_keys = KeyedTable(
                batch_df.sparkSession, self.path(f"{table}/_seen"), schema, ["_seen"]
            )
            prior_keys_df = seen_keys.read().filter(F.col("_in") < batch_id)
            join_condition = null_safe_join_condition([F.col(key)], ["_seen"])
            new_df = materialize(
                batch_df.dropDuplicates([key]).join(
                    prior_keys_df, join_condition, "left_anti"
                )
            )
            new_keys_df = new_df.select(key, F.lit(batch_id).cast("bigint")).toDF(
                *schema.names
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: handler(new_df, batch_id),
                lambda: seen_keys.upsert(new_keys_df, batch_id),
            )
            release_materialized(new_df)

        self.on_batch(df, table, process_new_rows)

    def write_batch(
        self, df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a micro-batch to its own Parquet partitions, which a replay overwrites."""
        writer = df.withColumn("batch_no", F.lit(batch_id)).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by, "batch_no").parquet(self.path(table))

    def process(self) -> None:
        """Run all sinks from their checkpoints until all available input is processed.

        If ``STREAM_INTERVAL_SECONDS`` is set, the queries run until stopped or until one fails.
        Raises ``CheckpointMismatchError`` if a table does not match its checkpoint.
        """
        for table in self._writers:
            self._bind_to_checkpoint(table)
        queries, conf = [], self._spark.conf
        settings = {
            name: conf.get(name, None) or value
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        interval = STREAM_INTERVAL_SECONDS.of(self._spark)
        trigger = (
            {"processingTime": f"{interval} seconds"}
            if interval
            else {"availableNow": True}
        )
        try:
            with session_settings(self._spark, settings):
                for name, writer in self._writers.items():
                    writer.option(
                        "checkpointLocation", self.path(f"checkpoints/{name}")
                    )
                    queries.append(writer.trigger(**trigger).start())
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def stored(self, table: str, like: DataFrame) -> DataFrame:
        """Read a table that the stream has appended to, using the schema of ``like``."""
        if not Location(self._spark, self.path(table)).names():
            return create_literal_df(self._spark, [], like.schema.toDDL())
        return (
            self._spark.read.schema(like.schema)
            .parquet(self.path(table))
            .select(*like.columns)
        )

    def _bind_to_checkpoint(self, table: str) -> None:
        """Assign a shared stream ID to a new table and its checkpoint, or validate existing IDs.

        Batch IDs restart under a different checkpoint, so new rows would be mistaken for replays.
        """
        directories = [
            Location(self._spark, self.path(subdir))
            for subdir in (table, f"checkpoints/{table}")
        ]
        id_files = [directory / _STREAM_ID_FILE for directory in directories]
        stream_ids = [id_file.read_json() for id_file in id_files if id_file.exists()]
        has_data = [bool(directory.names()) for directory in directories]
        both_exist_without_ids = not stream_ids and all(has_data)
        if len(set(stream_ids)) > 1 or (
            len(stream_ids) < 2 and any(has_data) and not both_exist_without_ids
        ):
            raise CheckpointMismatchError(
                f"{directories[0].path} was not written under {directories[1].path}; "
                "restore both, or start afresh in another output folder"
            )
        stream_id = stream_ids[0] if stream_ids else uuid.uuid4().hex
        for id_file in id_files:
            if not id_file.exists():
                id_file.write_json(stream_id)
