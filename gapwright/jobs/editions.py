"""Incremental upserts of new, late-arriving and corrected entries into the impact ranking table."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions.text import has_text, name_key
from gapwright.operators.keys import latest_per_key
from gapwright.operators.lookup import Lookup
from gapwright.sources.catalog import IMPACT_RANKINGS
from gapwright.sources.datasets import load
from gapwright.storage.location import Location
from gapwright.storage.workspace import output_folder, write_table


def impact_edition_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = 2,
) -> DataFrame:
    """Upsert the impact ranking into ``impact_current/`` in batches and return the final table.

    The table keeps the latest entry per school and year. Entries without a school or year are
    written to ``quarantine/impact_entries``.
    """
    destination = output_folder(spark, output_dir, "impact-editions")
    table_path = f"{destination}/impact_current"
    entries_df = load(spark, data_dir, IMPACT_RANKINGS)
    rejection_reason = F.when(
        has_text("institution"), F.when(F.col("year").isNull(), "no_year")
    )
    flagged_df = entries_df.withColumn(
        "reason", rejection_reason.otherwise("no_school")
    )
    write_table(
        flagged_df.dropna(subset="reason"), f"{destination}/quarantine/impact_entries"
    )

    valid_df = entries_df.filter(has_text("institution") & F.col("year").isNotNull())
    keyed_df = valid_df.withColumn("school_key", name_key("institution"))
    for batch_df in split_by_arrival(keyed_df, n_deliveries):
        upsert_batch(batch_df, table_path)
    output_columns = (
        "record_id",
        "institution",
        "country",
        "broad_impact",
        "score",
        "received_at",
    )
    return (
        spark.read.schema(keyed_df.schema)
        .parquet(table_path)
        .select("school_key", "year", *output_columns)
    )


def upsert_batch(batch_df: DataFrame, table_path: str) -> None:
    """Upsert entries by school_key and year into a Parquet table partitioned by year.

    Keeps the row with the latest received_at, breaking ties by the highest record_id, so upserts
    are idempotent and order-independent. Only the year partitions in the batch are read and
    overwritten, and Spark replaces them only after all new files have been written.
    """
    spark = batch_df.sparkSession
    candidates_df = batch_df
    if Location(spark, table_path).names():
        year_lookup = Lookup(batch_df.groupBy("year").count(), ["year"])
        # The filter on this side of the join enables dynamic partition pruning by year.
        batch_years_df = year_lookup.table.filter("count > 0").hint(
            year_lookup.join_method
        )
        existing_df = spark.read.schema(batch_df.schema).parquet(table_path)
        candidates_df = batch_df.unionByName(
            existing_df.join(batch_years_df, "year", "left_semi")
        )
    latest_df = latest_per_key(
        candidates_df, ["year", "school_key"], ["received_at", "record_id"]
    )
    writer = latest_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("year").parquet(table_path)


def split_by_arrival(entries_df: DataFrame, n_deliveries: int) -> list[DataFrame]:
    """Split entries into batches covering consecutive, equal-length intervals of received_at."""
    received_at = F.col("received_at")
    min_ts, max_ts = entries_df.agg(F.min(received_at), F.max(received_at)).first()
    if min_ts is None:
        return [entries_df]
    start_times = (
        min_ts + (max_ts - min_ts) * i / n_deliveries for i in range(n_deliveries)
    )
    start_conditions = [
        received_at >= F.lit(start.isoformat()).cast("timestamp_ntz")
        for start in start_times
    ]
    return [
        entries_df.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise([*start_conditions, F.lit(False)])
    ]
