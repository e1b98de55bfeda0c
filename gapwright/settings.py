"""Size thresholds for execution strategies, and streaming rate settings. None affects results.

Each is read from the session config, so a cluster can set it like any other Spark property.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark property with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for ``spark``, or the default."""
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum uncompressed size, in bytes, of a lookup table that is broadcast.
BROADCAST_BYTES = Setting("spark.gapwright.lookup.broadcastBytes", 64 * 2**20)

# Number of hot keys that skip the shuffle in a larger lookup. Other keys have at most 0.1% of rows.
HOT_KEYS = Setting("spark.gapwright.lookup.hotKeys", 1000)

# Maximum rows or distinct values assigned to one task as a unit. Larger groups are split.
ROWS_PER_TASK = Setting("spark.gapwright.rowsPerTask", 500_000)

# Size in bytes above which a delivered file is parsed by multiple tasks.
LARGE_FILE_BYTES = Setting("spark.gapwright.largeFileBytes", 2**20)

# Maximum input bytes per micro-batch. A larger backlog is processed in several batches.
STREAM_BATCH_BYTES = Setting("spark.gapwright.stream.batchBytes", 256 * 2**30)

# Trigger interval in seconds. With 0, a stream processes all available input and then stops.
STREAM_INTERVAL_SECONDS = Setting("spark.gapwright.stream.intervalSeconds", 0)
