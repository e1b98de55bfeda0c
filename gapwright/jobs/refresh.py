"""The entry point that takes all seven datasets from raw input to published output."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession

from gapwright.jobs.cleaning import DATASET_JOBS
from gapwright.jobs.publishing import (
    DEFAULT_JOB_OPTIONS,
    RunSummary,
    DatasetJob,
    JobOptions,
)
from gapwright.session import map_concurrently
from gapwright.sources.datasets import load_all, locate_dataset
from gapwright.storage.location import Location
from gapwright.storage.versions import next_version
from gapwright.storage.workspace import output_folder, create_literal_df, write_table

log = logging.getLogger(__name__)

RUN_SUMMARY_SCHEMA = (
    "dataset string, rows_in bigint, rows_out bigint, cells_filled bigint"
)


def refresh_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jobs: Sequence[DatasetJob] = DATASET_JOBS,
    options: JobOptions = DEFAULT_JOB_OPTIONS,
) -> DataFrame:
    """Clean and publish every dataset, and return the run summary, also written to ``account/``.

    All inputs are validated before anything is published; then the jobs run concurrently. Each
    writes a checkpoint under ``_runs/`` on completion. After an interrupted run, the next run on
    the same inputs processes only the unfinished datasets. After a completed run, or if the inputs
    have changed, all datasets are reprocessed.
    """
    destination = output_folder(spark, output_dir, "refresh")
    inputs = load_all(
        spark, data_dir, (job.dataset for job in jobs), options.keep_extra_columns
    )
    fingerprints = [
        locate_dataset(spark, data_dir, job.dataset).fingerprint() for job in jobs
    ]
    run_dir = _resume_or_create_run(
        Location(spark, destination) / "_runs", [*fingerprints, repr(options)]
    )
    summary_path = f"{destination}/account"
    if Location(spark, summary_path).exists():
        # Clear the previous summary so it does not describe outputs that are being overwritten.
        write_table(create_literal_df(spark, [], RUN_SUMMARY_SCHEMA), summary_path)

    def run_job_if_needed(job: DatasetJob) -> RunSummary:
        checkpoint = run_dir / f"{job.dataset.name}.json"
        if not checkpoint.exists():
            result = job.publish(inputs[job.dataset.name], destination, options)
            checkpoint.write_json(asdict(result.account))
        return RunSummary(**checkpoint.read_json())

    summaries = map_concurrently(spark, run_job_if_needed, jobs)
    summary_df = write_table(
        create_literal_df(spark, map(astuple, summaries), RUN_SUMMARY_SCHEMA),
        summary_path,
    )
    run_dir.mark_complete()
    return summary_df


def _resume_or_create_run(runs_root: Location, fingerprints: list[str]) -> Location:
    """Return the latest run's directory if it is incomplete with the same inputs, else a new one."""
    if previous_runs := runs_root.names():
        latest_run = runs_root / previous_runs[-1]
        manifest = latest_run / "inputs.json"
        if (
            not latest_run.is_complete()
            and manifest.exists()
            and manifest.read_json() == fingerprints
        ):
            log.info("resuming the unfinished run %s", latest_run.path)
            return latest_run
    run_dir = next_version(runs_root)
    (run_dir / "inputs.json").write_json(fingerprints)
    return run_dir
