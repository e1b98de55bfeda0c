"""The pipeline shared by all datasets: profile, clean, reconcile row counts and publish as CSV."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gapwright.errors import RowCountMismatchError
from gapwright.functions.sql import quoted
from gapwright.operators.reshape import union_tables
from gapwright.session import run_concurrently
from gapwright.sources.catalog import Dataset
from gapwright.sources.csv_files import write_csv
from gapwright.sources.datasets import load
from gapwright.storage.workspace import (
    output_folder,
    create_literal_df,
    write_table,
    write_tables,
)

log = logging.getLogger(__name__)

Reports = Mapping[str, DataFrame]

# Columns added by repairs. Undeclared columns with these names are temporarily renamed.
_RESERVED_COLUMNS = frozenset(
    {"n_filled", "reason", "column_name", "prediction", "n_train", "year"}
)


@dataclass(frozen=True)
class CleaningResult:
    """A dataset's cleaned rows, repair reports and intentionally dropped rows.

    ``rows`` may contain helper columns, which are not published. ``filled`` names the optional
    helper column that counts the filled cells in each row.
    """

    rows: DataFrame
    reports: Reports = field(default_factory=dict)
    dropped: DataFrame | None = None
    filled: str = "n_filled"


@dataclass(frozen=True)
class RowCountSource:
    """A report that already contains the input row count, and the SQL aggregate to extract it."""

    report: str
    aggregate: str


@dataclass(frozen=True)
class JobOptions:
    """Per-run overrides of a dataset's declared settings."""

    # Write part files even if the dataset asks for a single file, which needs a serial final step.
    part_files: bool = False
    # Accept columns that the dataset does not declare, and publish them unchanged after the others.
    keep_extra_columns: bool = False


DEFAULT_JOB_OPTIONS = JobOptions()


@dataclass(frozen=True)
class RunSummary:
    """Row and filled-cell counts for one dataset in a run."""

    dataset: str
    rows_in: int
    rows_out: int
    cells_filled: int


@dataclass(frozen=True)
class PublishResult:
    """The published rows and reports, the run summary, and ``CleaningResult.rows``."""

    rows: DataFrame
    reports: Reports
    account: RunSummary
    cleaned: DataFrame


@dataclass(frozen=True)
class DatasetJob:
    """A dataset's profiling and cleaning steps, and whether its consumers need a single file.

    Without ``clean``, the dataset is published unchanged. If ``rows_in`` points to a report with
    the input row count, counts are reconciled during the write. Otherwise this takes extra scans.
    """

    dataset: Dataset
    profile: Callable[[DataFrame], Reports]
    clean: Callable[[DataFrame], CleaningResult] = CleaningResult
    single_file: bool = False
    rows_in: RowCountSource | None = None

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        options: JobOptions = DEFAULT_JOB_OPTIONS,
    ) -> PublishResult:
        """Load the dataset from ``data_dir`` and ``publish`` it."""
        raw_df = load(spark, data_dir, self.dataset, options.keep_extra_columns)
        return self.publish(
            raw_df, output_folder(spark, output_dir, self.dataset.name), options
        )

    def publish(
        self,
        raw_df: DataFrame,
        output_dir: str,
        options: JobOptions = DEFAULT_JOB_OPTIONS,
    ) -> PublishResult:
        """Write ``<dataset>/`` as CSV and ``reports/<dataset>/<report>/`` as Parquet.

        Raises ``RowCountMismatchError`` and publishes no rows if cleaning added or lost any.
        """
        spark = raw_df.sparkSession
        name = self.dataset.name
        n_columns = len(raw_df.columns)
        reserved_columns = _RESERVED_COLUMNS.difference(self.dataset.columns)
        renamed_df = raw_df.withColumnsRenamed(
            {column: f"_extra_{column}" for column in reserved_columns}
        )
        profile_reports, cleaned = run_concurrently(
            spark,
            lambda: self.profile(raw_df),
            lambda: self._clean_and_reconcile(renamed_df),
        )
        report_dir = f"{output_dir}/reports/{name}"
        reports, rows_in, n_dropped = self._write_reports(
            profile_reports, cleaned, report_dir
        )

        n_filled = (
            cleaned.filled if cleaned.filled in cleaned.rows.columns else F.lit(0)
        )
        output_df = cleaned.rows.select(*map(quoted, renamed_df.columns), n_filled)
        write_metrics = Observation()
        published_df = write_csv(
            output_df.toDF(*raw_df.columns, "_cells_filled"),
            f"{output_dir}/{name}",
            single_file=self.single_file and not options.part_files,
            n_rows=None if rows_in is None else rows_in - n_dropped,
            observation=write_metrics,
            summed=["_cells_filled"],
        )
        rows_out = write_metrics.get["n_rows"]
        cells_filled = write_metrics.get["_cells_filled"]
        summary = RunSummary(name, rows_out + n_dropped, rows_out, cells_filled)

        shape_rows = [
            ("before", summary.rows_in, n_columns),
            ("after", summary.rows_out, n_columns),
        ]
        shape_df = create_literal_df(
            spark, shape_rows, "stage string, n_rows bigint, n_columns int"
        )
        reports["shape"] = write_table(shape_df, f"{report_dir}/shape")
        log.info("published %s/%s: %s", output_dir, name, summary)
        return PublishResult(published_df, reports, summary, cleaned.rows)

    def _clean_and_reconcile(self, raw_df: DataFrame) -> CleaningResult:
        """Clean ``raw_df`` and reconcile row counts, unless it is unchanged or checked on write."""
        cleaned = self.clean(raw_df)
        if self.rows_in or (cleaned.rows is raw_df and cleaned.dropped is None):
            return cleaned
        stages = {"in": raw_df, "out": cleaned.rows, "dropped": cleaned.dropped}
        counts_df = union_tables(
            df.agg(F.lit(stage).alias("stage"), F.count("*").alias("n_rows"))
            for stage, df in stages.items()
            if df is not None
        )
        row_counts = dict(counts_df.collect())
        if row_counts["in"] != row_counts["out"] + row_counts.get("dropped", 0):
            raise RowCountMismatchError(
                f"the rows of {self.dataset.name} do not add up: {row_counts}"
            )
        return cleaned

    def _write_reports(
        self, profile_reports: Reports, cleaned: CleaningResult, report_dir: str
    ) -> tuple[dict[str, DataFrame], int | None, int]:
        """Write the reports and return them with the input (if known) and dropped row counts."""
        reports = {**profile_reports, **cleaned.reports}
        input_metrics = Observation()
        dropped_metrics = Observation()
        if self.rows_in:
            name = self.rows_in.report
            n_rows = F.zeroifnull(F.expr(self.rows_in.aggregate))
            reports[name] = reports[name].observe(input_metrics, n_rows.alias("n_rows"))
        if cleaned.dropped is not None:
            reports["dropped_rows"] = cleaned.dropped.observe(
                dropped_metrics, F.count("*").alias("n_rows")
            )
        written_reports = write_tables(reports, report_dir) if reports else {}
        rows_in = input_metrics.get["n_rows"] if self.rows_in else None
        return (
            written_reports,
            rows_in,
            0 if cleaned.dropped is None else dropped_metrics.get["n_rows"],
        )
