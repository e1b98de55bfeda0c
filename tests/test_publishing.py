"""Tests for the seven dataset jobs and the refresh: outputs, reports, validation and restarts."""

import csv
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwright.errors import RowCountMismatchError, SchemaMismatchError
from gapwright.functions.splits import is_held_out
from gapwright.jobs import cleaning
from gapwright.jobs.publishing import RunSummary, CleaningResult, JobOptions
from gapwright.jobs.refresh import refresh_all_datasets
from gapwright.plans.distributions import attainment_box_stats, attainment_histograms
from gapwright.sources.catalog import (
    ATTAINMENT,
    ATTAINMENT_YEARS,
    EXPENDITURE,
    EXPENDITURE_KEY,
    EXPENDITURE_YEARS,
    IMPACT_RANKINGS,
    RAW_DATASETS,
    SCHOOL_COUNTRIES,
    SCHOOL_PROFILES,
    TEACHING_RANKINGS,
)
from gapwright.sources.csv_files import write_csv
from gapwright.sources.datasets import load
from gapwright.storage.location import Location
from tests.comparing import assert_matches_sql, assert_rows, read_as_pandas
from tests.made_up import write_dataset

EXPECTED_REPORTS = {
    "school_profiles": {"null_or_empty_counts", "dropped_rows"},
    "impact_rankings": {
        "null_counts",
        "broad_impact_summary",
        "broad_impact_histogram",
    },
    "expenditure": {"null_counts", "holdout_error", "gaps_by_year", "filled_cells"},
    "attainment": {"null_counts", "summary", "histograms", "box_plots"},
    "school_countries": {"statistics"},
    "award_rankings": {"statistics", "dropped_rows", "null_counts"},
    "teaching_rankings": {"statistics", "ratio_counts"},
}


def count_records(file: Path) -> int:
    with file.open(newline="", encoding="utf-8") as handle:
        return sum(1 for _ in csv.DictReader(handle))


@pytest.fixture
def two_datasets(tmp_path):
    write_dataset(
        tmp_path / "in", SCHOOL_COUNTRIES, [{"school_name": "Ab", "country": "Ara"}]
    )
    return write_dataset(
        tmp_path / "in", TEACHING_RANKINGS, [{"year": 2011}, {"year": 2012}]
    )


class SpyJobs:
    """Two jobs that record their runs. The teaching job fails on write if ``failing`` is set."""

    def __init__(self):
        self.ran, self.failing = [], False
        self.jobs = [
            self._watched(cleaning.SCHOOL_LIST_JOB),
            self._watched(cleaning.TEACHING_JOB),
        ]

    def _watched(self, job):
        def clean(raw_df):
            self.ran.append(job.dataset.name)
            result = job.clean(raw_df)
            if self.failing and job is cleaning.TEACHING_JOB:
                error = F.when(
                    F.col("year") == 2012, F.raise_error(F.lit("stopped"))
                ).otherwise("")
                return replace(result, rows=result.rows.withColumn("country", error))
            return result

        return replace(job, clean=clean)

    def refresh(self, spark, data_dir, output_dir, failing=False):
        self.ran, self.failing = [], failing
        return refresh_all_datasets(spark, data_dir, str(output_dir), self.jobs)


def test_refresh_from_csv_publishes_files_reports_and_run_summary(
    spark, awkward_dir, tmp_path
):
    for dataset in RAW_DATASETS:
        write_csv(
            load(spark, awkward_dir, dataset), f"{tmp_path}/in/{dataset.name}.csv"
        )
    output = tmp_path / "out"
    summary_df = refresh_all_datasets(spark, f"{tmp_path}/in", str(output))
    assert_matches_sql(summary_df, refresh_all_datasets, awkward_dir)
    assert_rows(spark.read.parquet(str(output / "account")), summary_df.collect())

    rows_out = {row.dataset: row.rows_out for row in summary_df.collect()}
    for job in cleaning.DATASET_JOBS:
        name = job.dataset.name
        files = list((output / name).glob("*.csv"))
        assert len(files) == 1 or not job.single_file
        assert sum(map(count_records, files)) == rows_out[name]
        reports = {path.name for path in (output / "reports" / name).iterdir()}
        assert reports == EXPECTED_REPORTS[name] | {"shape"}


def test_award_job_reports_on_each_cleaning_step(spark, tmp_path):
    rows = [
        {"university_name": "Ab", "award": 1.0, "ns": 2.0},
        {"university_name": "", "award": 1.0},
        {"university_name": "Cod", "ns": 90.0},
        {},
    ]
    data_dir = write_dataset(tmp_path / "in", cleaning.AWARDS_JOB.dataset, rows)
    cleaning.AWARDS_JOB.run(spark, data_dir, str(tmp_path / "out"))
    rerun = cleaning.AWARDS_JOB.run(spark, data_dir, str(tmp_path / "out"))
    assert_rows(rerun.rows.select("record_id", "ns"), [(1, 2.0), (2, 2.0)])
    assert_rows(
        rerun.reports["dropped_rows"].select("reason"), [("no_award",), ("both",)]
    )
    assert_rows(rerun.reports["shape"], [("before", 4, 12), ("after", 2, 12)])
    assert_rows(
        rerun.reports["null_counts"].filter("column_name = 'ns'"), [("ns", 2, 1, 0)]
    )
    stats_df = rerun.reports["statistics"].filter("column_name = 'ns'")
    assert_rows(stats_df.select("n_null", "n_present", "mean"), [(2, 2, 46.0)])


def test_attainment_job_reports_distribution_per_year(spark, awkward_dir):
    reports = cleaning.ATTAINMENT_JOB.run(spark, awkward_dir).reports
    assert_matches_sql(reports["histograms"], attainment_histograms, awkward_dir)
    assert_matches_sql(reports["box_plots"], attainment_box_stats, awkward_dir)

    pdf = read_as_pandas(awkward_dir, ATTAINMENT)
    expected = []
    for column, year in ATTAINMENT_YEARS.items():
        values = pdf[column][np.isfinite(pdf[column])]
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        stats = values.agg(["mean", "std", "min", "max"])
        iqr_stats = (q3 - q1, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        expected.append(
            (year, len(values), values.nunique(), *stats, q1, median, q3, *iqr_stats)
        )
    assert_rows(reports["summary"], expected)


def test_impact_job_profiles_target_counting_null_as_distinct_value(spark, tmp_path):
    rows = [{"broad_impact": rank} for rank in (0, 10, 10, 100, None)]
    reports = cleaning.IMPACT_JOB.run(
        spark, write_dataset(tmp_path, IMPACT_RANKINGS, rows)
    ).reports
    stats = (30.0, 2200**0.5, 0.0, 100.0, 7.5, 10.0, 32.5, 25.0, -30.0, 70.0)
    assert_rows(reports["broad_impact_summary"], [("broad_impact", 4, 4, *stats)])
    bins = sorted(map(tuple, reports["broad_impact_histogram"].collect()))
    counts = [1, 2, 0, 0, 0, 0, 0, 0, 0, 1]
    assert [row[-3:] for row in bins] == [
        (10 * i, 10 * i + 10, n) for i, n in enumerate(counts)
    ]
    assert_rows(reports["null_counts"].filter("n_null = 1"), [("broad_impact", 5, 1)])


def test_profile_and_teaching_jobs_count_missing_ratios(spark, tmp_path):
    ratios = ["5:5", "5:5", "", " ", None]
    write_dataset(
        tmp_path, SCHOOL_PROFILES, [{"stats_female_male_ratio": r} for r in ratios]
    )
    rows = [{"female_male_ratio": ratio} for ratio in ratios]
    data_dir = write_dataset(tmp_path, TEACHING_RANKINGS, rows)
    counts_df = cleaning.PROFILES_JOB.run(spark, data_dir).reports[
        "null_or_empty_counts"
    ]
    assert_rows(counts_df.filter("n_missing < 5"), [("stats_female_male_ratio", 5, 2)])
    counts_df = cleaning.TEACHING_JOB.run(spark, data_dir).reports["ratio_counts"]
    assert_rows(counts_df, [("5:5", 2), ("", 1), (" ", 1), (None, 1)])


def test_expenditure_job_evaluates_random_forest_on_holdout_set(spark, tmp_path):
    holdout_ids = {i for (i,) in spark.range(1, 61).filter(is_held_out("id")).collect()}
    base_row = dict.fromkeys(EXPENDITURE_KEY, "k") | dict.fromkeys(
        EXPENDITURE_YEARS, 1.0
    )
    rows = [
        base_row | {"y1995": 5.0 if i in holdout_ids else 2.0} for i in range(1, 61)
    ]
    rows += [base_row | {"y2000": None}, base_row | {"y2005": None}]
    data_dir = write_dataset(tmp_path, EXPENDITURE, rows)
    reports = cleaning.EXPENDITURE_JOB.run(spark, data_dir).reports
    assert_rows(reports["holdout_error"], [(len(holdout_ids), 3.0)])
    assert_rows(reports["filled_cells"], [(61, 2000)])
    gaps_df = reports["gaps_by_year"].filter("n_filled + n_left > 0")
    assert_rows(gaps_df, [(2000, 1, 0), (2005, 0, 1)])


def test_job_options_enable_extra_columns_and_part_files(spark, tmp_path):
    header = cleaning.AWARDS_JOB.dataset.header
    job = cleaning.award_clean_job
    records = [
        f"n_filled,{header},reason",
        "7,1,Ab,,,1,,2,,,2011,own",
        ",2,Cod,,,1,,,,,2011,",
    ]
    (tmp_path / "award_rankings.csv").write_text("\n".join(records))
    with pytest.raises(SchemaMismatchError, match="n_filled is not declared"):
        job(spark, str(tmp_path))
    options = JobOptions(part_files=True, keep_extra_columns=True)
    published_df = job(spark, str(tmp_path), str(tmp_path / "out"), options)
    expected = [(2.0, "7", "own"), (2.0, None, None)]
    assert_rows(published_df.select("ns", "n_filled", "reason"), expected)
    assert not (tmp_path / "out" / "award_rankings" / "part-00000.csv").exists()


def test_nothing_is_published_when_cleaning_duplicates_rows(
    spark, two_datasets, tmp_path
):
    duplicating_job = replace(
        cleaning.SCHOOL_LIST_JOB, clean=lambda df: CleaningResult(df.union(df), {})
    )
    with pytest.raises(RowCountMismatchError):
        duplicating_job.run(spark, two_datasets, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("part_files", [False, True])
def test_row_count_mismatch_does_not_overwrite_existing_output(
    spark, two_datasets, tmp_path, part_files
):
    def duplicate_rows(raw_df):
        result = cleaning.clean_teaching(raw_df)
        return replace(result, rows=result.rows.union(result.rows))

    output = tmp_path / "out"
    options = JobOptions(part_files=part_files)
    cleaning.TEACHING_JOB.run(spark, two_datasets, str(output), options)
    with pytest.raises(RowCountMismatchError, match="2 rows, not 4"):
        replace(cleaning.TEACHING_JOB, clean=duplicate_rows).run(
            spark, two_datasets, str(output), options
        )
    assert sum(map(count_records, (output / "teaching_rankings").glob("*.csv"))) == 2


def test_teaching_job_scans_input_four_times(spark, awkward_dir, tmp_path):
    raw_df = load(spark, awkward_dir, TEACHING_RANKINGS)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    cleaning.TEACHING_JOB.publish(
        raw_df.mapInArrow(count_rows, raw_df.schema), str(tmp_path)
    )
    assert n_read.value == 4 * raw_df.count()


@pytest.mark.parametrize(
    ("job", "n_scans"),
    [
        (cleaning.PROFILES_JOB, 4),
        (cleaning.IMPACT_JOB, 4),
        (cleaning.EXPENDITURE_JOB, 5),
        (cleaning.ATTAINMENT_JOB, 3),
        (cleaning.SCHOOL_LIST_JOB, 2),
        (cleaning.AWARDS_JOB, 7),
    ],
)
def test_jobs_count_input_rows_without_extra_scan(
    spark, awkward_dir, tmp_path, job, n_scans
):
    raw_df = load(spark, awkward_dir, job.dataset)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    summary = job.publish(
        raw_df.mapInArrow(count_rows, raw_df.schema), str(tmp_path)
    ).account
    assert summary.rows_in == raw_df.count()
    assert n_read.value == n_scans * summary.rows_in


@pytest.mark.parametrize("on_object_store", [False, True])
@pytest.mark.parametrize("part_files", [False, True])
@pytest.mark.parametrize("copies", [0, 2])
def test_run_summary_handles_nulls_duplicates_and_empty_input(
    spark, tmp_path, monkeypatch, copies, part_files, on_object_store
):
    monkeypatch.setattr(Location, "can_concatenate", lambda _: not on_object_store)
    base_row = {"subjects_offered": "Law"}
    profiles = [base_row | {"stats_female_male_ratio": "5:5"}, base_row, {}] * copies
    data_dir = write_dataset(tmp_path / "in", SCHOOL_PROFILES, profiles)
    job = replace(cleaning.PROFILES_JOB, single_file=not part_files)
    result = job.run(spark, data_dir, str(tmp_path / "out"))
    assert result.account == RunSummary(
        "school_profiles", 3 * copies, 2 * copies, copies
    )
    assert result.rows.columns == list(SCHOOL_PROFILES.columns)
    assert_rows(result.rows.select("stats_female_male_ratio"), [("5:5",)] * 2 * copies)
    assert (tmp_path / "out" / "school_profiles" / "_SUCCESS").exists()


def test_part_files_are_overwritten_only_if_no_rows_are_lost(spark, tmp_path):
    def drop_rows(raw_df):
        result = cleaning.clean_profiles(raw_df)
        return replace(result, rows=result.rows.filter("subjects_offered = 'Law'"))

    output = tmp_path / "out"
    for subject in ("Law", "Art"):
        profiles = [{"subjects_offered": subject}, {}]
        data_dir = write_dataset(tmp_path / "in", SCHOOL_PROFILES, profiles)
        cleaning.PROFILES_JOB.run(spark, data_dir, str(output))
    with pytest.raises(RowCountMismatchError):
        replace(cleaning.PROFILES_JOB, clean=drop_rows).run(
            spark, data_dir, str(output)
        )
    assert sum(map(count_records, (output / "school_profiles").glob("*.csv"))) == 2
    assert {path.name for path in output.iterdir()} == {"school_profiles", "reports"}


def test_invalid_input_fails_refresh_before_any_write(spark, two_datasets, tmp_path):
    spark.range(1).write.mode("overwrite").parquet(
        f"{two_datasets}/teaching_rankings.parquet"
    )
    with pytest.raises(SchemaMismatchError):
        SpyJobs().refresh(spark, two_datasets, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_restart_processes_only_unfinished_datasets(spark, two_datasets, tmp_path):
    spy, output = SpyJobs(), tmp_path / "out"
    with pytest.raises(Exception, match="stopped"):
        spy.refresh(spark, two_datasets, output, failing=True)
    assert (output / "school_countries" / "_SUCCESS").exists()
    assert not (output / "teaching_rankings" / "_SUCCESS").exists()
    assert not list((output / "teaching_rankings").glob("*.csv"))
    assert not (output / "account").exists()

    expected = [("school_countries", 1, 1, 0), ("teaching_rankings", 2, 2, 2)]
    assert_rows(spy.refresh(spark, two_datasets, output), expected)
    assert spy.ran == ["teaching_rankings"]
    assert_rows(spy.refresh(spark, two_datasets, output), expected)
    assert len(spy.ran) == 2


def test_failed_run_clears_previous_run_summary(spark, two_datasets, tmp_path):
    spy, output = SpyJobs(), tmp_path / "out"
    spy.refresh(spark, two_datasets, output)
    with pytest.raises(Exception, match="stopped"):
        spy.refresh(spark, two_datasets, output, failing=True)
    assert spark.read.parquet(str(output / "account")).isEmpty()
    (previous_file,) = (output / "teaching_rankings").glob("*.csv")
    assert count_records(previous_file) == 2


def test_restart_runs_full_refresh_when_inputs_change(spark, two_datasets, tmp_path):
    spy = SpyJobs()
    with pytest.raises(Exception, match="stopped"):
        spy.refresh(spark, two_datasets, tmp_path / "out", failing=True)
    write_dataset(two_datasets, SCHOOL_COUNTRIES, [{"school_name": "Cod"}])
    summary_df = spy.refresh(spark, two_datasets, tmp_path / "out")
    assert_rows(
        summary_df, [("school_countries", 2, 2, 0), ("teaching_rankings", 2, 2, 2)]
    )
