"""Ingestion jobs that parse publishers' raw CSV files and string-formatted numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions import text
from gapwright.operators.reshape import alias_all, aggregate_per_column
from gapwright.sources.catalog import (
    EXPENDITURE,
    LANDED_FILES,
    TEACHING_RANKINGS,
    Dataset,
)
from gapwright.sources.datasets import load
from gapwright.sources.deliveries import (
    split_into_balanced_chunks,
    select_valid_records,
    parse_chunks,
)
from gapwright.storage.workspace import output_folder, write_table


def ingest_files(files_df: DataFrame, dataset: Dataset, output_dir: str) -> DataFrame:
    """Parse the files for ``dataset`` into a typed table and return the valid records.

    The ``<dataset>_delivered`` table is partitioned by outcome, so valid and quarantined data are
    written in one pass and one commit. Quarantined records and files retain their raw text and
    rejection reason.
    """
    chunks_df = split_into_balanced_chunks(
        files_df.filter(F.col("dataset") == dataset.name)
    )
    table_path = f"{output_dir}/{dataset.name}_delivered"
    return select_valid_records(
        write_table(
            parse_chunks(chunks_df, dataset), table_path, partition_by="outcome"
        )
    )


def expenditure_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load expenditure CSV files using the declared schema, quarantining invalid data."""
    destination = output_folder(spark, output_dir, "expenditure-load")
    valid_df = ingest_files(
        load(spark, data_dir, LANDED_FILES), EXPENDITURE, destination
    )
    return valid_df.drop("file_name")


def teaching_text_to_numbers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the teaching ranking's string-formatted numbers; placeholders become null.

    ``reports/unreadable_texts`` counts the non-null values in each column that failed to parse.
    """
    entries_df = load(spark, data_dir, TEACHING_RANKINGS)
    rank_from, rank_to = text.parse_rank_range("world_rank")
    parsed_columns = {
        "world_rank": {"rank_from": rank_from, "rank_to": rank_to},
        "international": {"international": text.printed_points("international")},
        "income": {"income": text.printed_points("income")},
        "num_students": {"num_students": text.printed_count("num_students")},
        "international_students": {
            "international_pct": text.printed_percent("international_students")
        },
        "female_male_ratio": {"female_pct": text.ratio_first_part("female_male_ratio")},
    }

    def build_parse_counts(column: str) -> dict[str, Column]:
        n_parsed = F.count(F.coalesce(*parsed_columns[column].values()))
        return {"n_texts": F.count(column), "n_unreadable": F.count(column) - n_parsed}

    destination = output_folder(spark, output_dir, "teaching-numbers")
    write_table(
        aggregate_per_column(entries_df, parsed_columns, build_parse_counts),
        f"{destination}/reports/unreadable_texts",
    )
    numeric_columns = (
        expr for exprs in parsed_columns.values() for expr in alias_all(exprs)
    )
    return entries_df.select("university_name", "year", *numeric_columns)
