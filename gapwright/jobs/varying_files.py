"""Clean delivered award files with varying schemas, where only three columns are declared."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.session import session_settings
from gapwright.sources.catalog import AWARD_RANKINGS, LANDED_FILES
from gapwright.sources.csv_files import write_csv
from gapwright.sources.datasets import load
from gapwright.sources.deliveries import split_into_balanced_chunks, parse_by_header
from gapwright.storage.workspace import (
    materialize_with_metrics,
    output_folder,
    create_literal_df,
    write_tables,
)

DECLARED_COLUMNS = {"university_name": "string", "award": "double", "ns": "double"}
REQUIRED_COLUMNS = ("university_name", "award")


def extra_columns_clean_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_extra: bool = True,
) -> DataFrame:
    """Publish the valid records of all award files with ns imputed, allowing extra columns.

    ``award_delivered/`` includes every undeclared column. If ``keep_extra`` is false, files with
    such columns are rejected. Rejected data goes to ``quarantine/award_deliveries`` with a reason.
    """
    files_df = load(spark, data_dir, LANDED_FILES).filter(
        F.col("dataset") == AWARD_RANKINGS.name
    )
    is_valid = F.isnull("reason")
    parsed_df, metrics = materialize_with_metrics(
        parse_by_header(
            split_into_balanced_chunks(files_df),
            DECLARED_COLUMNS,
            REQUIRED_COLUMNS,
            keep_extra,
        ),
        n_read=F.count_if(F.col("record_no") > 0),
        n_kept=F.count_if(is_valid),
        mean_ns=F.avg("ns"),
    )
    valid_df = parsed_df.filter(is_valid).withColumn(
        "ns", F.coalesce("ns", F.lit(metrics["mean_ns"]))
    )
    # Safe to collect: one row per extra column in the published header.
    extra_names_df = parsed_df.select(F.explode(F.map_keys("extras"))).distinct()
    extra_names = sorted(name for (name,) in extra_names_df.collect())

    destination = output_folder(spark, output_dir, "award-deliveries")
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        wide_df = valid_df.select(
            *DECLARED_COLUMNS,
            *(F.col("extras")[name].alias(name) for name in extra_names),
        )
        write_csv(wide_df, f"{destination}/award_delivered")
    row_counts = {"before": metrics["n_read"], "after": metrics["n_kept"]}
    shape_rows = (
        (stage, n_rows, len(DECLARED_COLUMNS) + len(extra_names))
        for stage, n_rows in row_counts.items()
    )
    shape_df = create_literal_df(
        spark, shape_rows, "stage string, n_rows bigint, n_columns int"
    )
    rejected_df = parsed_df.filter(~is_valid).select(
        "file_id", "record_no", "raw_text", "reason"
    )
    tables = {
        "reports/award_delivered/shape": shape_df,
        "quarantine/award_deliveries": rejected_df,
    }
    write_tables(tables, destination)

    non_null_extras = F.sort_array(
        F.filter(F.map_entries("extras"), lambda x: F.isnotnull(x["value"]))
    )
    extra_arrays = non_null_extras["key"].alias("extra_names"), non_null_extras[
        "value"
    ].alias("extra_values")
    return valid_df.select(
        "file_id", F.col("record_no").cast("bigint"), *DECLARED_COLUMNS, *extra_arrays
    )
