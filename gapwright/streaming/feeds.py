"""Streams that deduplicate at-least-once feeds of revisions and whole files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.plans.rules import validate_revisions
from gapwright.sources.catalog import (
    AWARD_RANKINGS,
    EXPENDITURE_KEY,
    EXPENDITURE_REVISIONS,
    LANDED_FILES,
)
from gapwright.sources.deliveries import (
    split_into_chunks,
    select_valid_records,
    parse_chunks,
)
from gapwright.sources.keyed_table import KeyedTable
from gapwright.streaming.runner import StreamRun, read_stream

_CELL_KEY = [*EXPENDITURE_KEY, "year"]
_REVISION_COLUMNS = ("revision_id", "origin", "amount", "issued_at")


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest revision of each expenditure figure, handling late and duplicate records.

    Revisions are ordered by issued_at, then by revision_id. Revisions without a valid cell key
    are quarantined.
    """
    valid_df, quarantine_df = validate_revisions(
        read_stream(spark, data_dir, EXPENDITURE_REVISIONS)
    )
    figures_df = valid_df.select(
        *_CELL_KEY, *_REVISION_COLUMNS, F.lit(1).cast("bigint").alias("n_revisions")
    )
    run = StreamRun(spark, output_dir, "revision_upsert")
    table = KeyedTable(spark, run.path("figures"), figures_df.schema, _CELL_KEY)

    def upsert_revisions(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.unionByName(
            table.read().join(batch_df, _CELL_KEY, "left_semi")
        )
        latest_df = candidates_df.groupBy(*_CELL_KEY).agg(
            F.max_by(
                F.struct(*_REVISION_COLUMNS), F.struct("issued_at", "revision_id")
            ).alias("newest"),
            F.sum("n_revisions").alias("n_revisions"),
        )
        table.upsert(latest_df.select(*_CELL_KEY, "newest.*", "n_revisions"), batch_id)

    run.on_first_deliveries(figures_df, "revision_id", "figures", upsert_revisions)
    run.append(quarantine_df, "quarantine")
    run.process()
    return table.read()


def stream_csv_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming award-ranking file exactly once and quarantine invalid input.

    Files are deduplicated by name and content, storing only a digest of the two. Deduplication
    runs per chunk, which also distributes a large file across many tasks. The ``entries`` table
    is partitioned by outcome, with one partition for loaded rows and two for quarantined ones.
    """
    landed_df = read_stream(spark, data_dir, LANDED_FILES)
    digest = F.sha2(F.to_json(F.struct("file_name", F.sha2("content", 256))), 256)
    award_files_df = landed_df.filter(
        F.col("dataset") == AWARD_RANKINGS.name
    ).withColumn("digest", digest)
    chunks_df = split_into_chunks(
        award_files_df.select("file_id", "file_name", "digest", "content")
    )
    keyed_chunks_df = chunks_df.withColumn(
        "chunk_id", F.concat_ws(":", "digest", "chunk_no")
    )
    run = StreamRun(spark, output_dir, "csv_intake")

    def load_chunks(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_chunks(batch_df, AWARD_RANKINGS)
        run.write_batch(parsed_df, "entries", batch_id, partition_by=["outcome"])

    run.on_first_deliveries(keyed_chunks_df, "chunk_id", "entries", load_chunks)
    run.process()
    stored_df = run.stored(
        "entries", like=parse_chunks(keyed_chunks_df, AWARD_RANKINGS)
    )
    return select_valid_records(stored_df).drop("file_id")
