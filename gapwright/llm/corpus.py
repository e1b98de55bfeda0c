"""Shared helpers for reading, deduplicating, sizing and sampling document tables."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.llm.expressions import text_or_empty

_SAMPLE_HASH_RANGE = 2**62


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any Hadoop-compatible file system."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Corpus:
    """Documents with unique ids, and their total text size in bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Build a corpus deduplicated by ``doc_id``, in one scan if the ids are already unique.

        Rows with a null id are dropped. Among rows that share an id, the one whose text sorts
        last is kept. Column values are not modified.
        """
        df = docs.filter(F.col("doc_id").isNotNull())
        id_stats_df = df.groupBy("doc_id").agg(
            F.count("*").alias("n_rows"), F.max(F.octet_length("text")).alias("n_bytes")
        )
        max_rows_per_id, n_bytes = id_stats_df.agg(
            F.max("n_rows"), F.sum("n_bytes")
        ).first()
        if (max_rows_per_id or 0) > 1:
            row = F.struct("*")
            sort_key = F.struct("text", F.to_json(row))
            keyed_df = df.select("doc_id", row.alias("row"), sort_key.alias("by"))
            df = (
                keyed_df.groupBy("doc_id")
                .agg(F.max_by("row", "by").alias("row"))
                .select("row.*")
            )
        return cls(df, n_bytes or 0)

    @property
    def texts(self) -> DataFrame:
        """The doc_id and text columns, with null texts replaced by empty strings."""
        return self.rows.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )

    def n_parts(self, target_bytes: int) -> int:
        """Return the partition count for at most about ``target_bytes`` of text per partition.

        If that would leave shuffle tasks idle, partitions are made up to 16 times smaller.
        """
        n_for_size = self.n_bytes / target_bytes
        n_for_parallelism = min(
            get_shuffle_partitions(self.rows.sparkSession), 16 * n_for_size
        )
        return math.ceil(max(n_for_size, n_for_parallelism, 1))


def with_new_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text column, and recompute ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, taking the smallest hashes of ``key``.

    Rows are prefiltered to twice the required fraction, which keeps the total task output small.
    """
    key_hash = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(key_hash <= int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
