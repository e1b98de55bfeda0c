"""Running statistics over streaming input. Each micro-batch upserts only the changed aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapwright.functions.missing import MissingKind
from gapwright.operators.frequency import mode_aggregates
from gapwright.operators.missing import missing_counts
from gapwright.plans.rules import NOT_AVAILABLE
from gapwright.sources.catalog import IMPACT_RANKINGS, TEACHING_RANKINGS
from gapwright.sources.keyed_table import KeyedTable
from gapwright.streaming.runner import StreamRun, read_stream

_FILL_VALUE_SCHEMA = "year int, n_rows bigint, n_null bigint, mode_ratio string, n_mode bigint, fill_value string"


def stream_missing_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of null, NaN and empty values in each column of the impact ranking."""
    entries_df = read_stream(spark, data_dir, IMPACT_RANKINGS)
    counts_df = missing_counts(
        entries_df.withColumn("arrival_day", F.col("received_at").cast("date")),
        IMPACT_RANKINGS.published_columns,
        MissingKind.GAP | MissingKind.EMPTY,
        by=["arrival_day"],
    )
    run = StreamRun(spark, output_dir, "missing_monitor")
    table = KeyedTable(
        spark, run.path("counts"), counts_df.schema, ["arrival_day", "column_name"]
    )
    run.on_batch(counts_df, "counts", table.upsert)
    run.process()
    return table.read()


def stream_ratio_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the gender-ratio mode and null fill value for each year of the teaching ranking."""
    ratio = F.col("female_male_ratio")
    entries_df = read_stream(spark, data_dir, TEACHING_RANKINGS)
    # Count each row towards both its year's total (keyed by a null ratio) and its own ratio.
    ratio_keys = F.explode(F.array_distinct(F.array(F.lit(None), ratio)))
    counts_df = (
        entries_df.withColumn("mode_ratio", ratio_keys)
        .groupBy("year", "mode_ratio")
        .agg(F.count("*").alias("n_rows"), F.count_if(ratio.isNull()).alias("n_null"))
    )
    run = StreamRun(spark, output_dir, "ratio_mode")
    schema = StructType.fromDDL(_FILL_VALUE_SCHEMA)
    table = KeyedTable(spark, run.path("fill_values"), schema, ["year"])
    run.on_batch(
        counts_df,
        "fill_values",
        lambda batch_df, batch_id: table.upsert(
            _update_fill_values(batch_df, table.read()), batch_id
        ),
    )
    run.process()
    return table.read()


def _update_fill_values(
    updated_counts_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Recompute yearly fill values. Counts only grow, so the mode is a stored or updated ratio."""
    candidates_df = updated_counts_df.withColumn("n_mode", F.col("n_rows"))
    mode_ratio, n_mode = mode_aggregates("mode_ratio", "n_mode")
    yearly_stats_df = (
        candidates_df.unionByName(stored_df.drop("fill_value"))
        .groupBy("year")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.max("n_null").alias("n_null"),
            mode_ratio.alias("mode_ratio"),
            n_mode.alias("n_mode"),
        )
    )
    is_null_most_frequent = F.col("n_null") > F.col("n_mode")
    fill_value = F.when(is_null_most_frequent, NOT_AVAILABLE).otherwise(
        F.col("mode_ratio")
    )
    return yearly_stats_df.withColumn("fill_value", fill_value)
