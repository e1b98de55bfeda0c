"""Check that streams match batch results regardless of micro-batch boundaries and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gapwright.errors import CheckpointMismatchError
from gapwright.session import session_settings
from gapwright.settings import STREAM_BATCH_BYTES, STREAM_INTERVAL_SECONDS
from gapwright.sources import catalog
from gapwright.streaming.feeds import stream_csv_intake, stream_revision_upsert
from gapwright.streaming.monitors import stream_missing_monitor, stream_ratio_mode
from gapwright.streaming.repairs import stream_award_clean, stream_linear_repair
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import generate_edge_case_rows, write_dataset


def delete_last_commits(output: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commit_log in output.glob("*/checkpoints/*/commits"):
        last_id = max(
            int(entry.name) for entry in commit_log.iterdir() if entry.name.isdigit()
        )
        for name in (str(last_id), f".{last_id}.crc"):
            (commit_log / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("stream", "dataset"),
    [
        (stream_missing_monitor, catalog.IMPACT_RANKINGS),
        (stream_ratio_mode, catalog.TEACHING_RANKINGS),
        (stream_revision_upsert, catalog.EXPENDITURE_REVISIONS),
        (stream_csv_intake, catalog.LANDED_FILES),
    ],
)
def test_batching_restarts_and_replays_do_not_change_result(
    spark, tmp_path, stream, dataset
):
    rows = generate_edge_case_rows(dataset, seed=2)
    data_dir = str(tmp_path / "in")
    output = tmp_path / "out"
    with session_settings(spark, {STREAM_BATCH_BYTES.name: "1"}):
        for chunk_ids in ((0, 1), (2, 3)):
            for chunk_id in chunk_ids:
                write_dataset(data_dir, dataset, rows[chunk_id::4])
            assert_matches_sql(stream(spark, data_dir, str(output)), stream, data_dir)
            delete_last_commits(output)
    assert list(output.glob("*/checkpoints/*/offsets/3"))


def test_award_stream_reuses_initial_mean(spark, tmp_path):
    def process_batch(rows):
        data_dir = write_dataset(tmp_path / "in", catalog.AWARD_RANKINGS, rows)
        cleaned_df = stream_award_clean(spark, data_dir, str(tmp_path))
        return cleaned_df.select("record_id", "ns", "ns_filled")

    base_row = {"university_name": "Ab", "award": 0.0}
    process_batch(
        [{**base_row, "ns": 2.0}, {**base_row, "ns": 4.0}, {"award": 0.0, "ns": 90.0}]
    )
    delete_last_commits(tmp_path)
    new_rows = [
        {**base_row, "record_id": 4, "ns": 50.0},
        {**base_row, "record_id": 5},
        {"record_id": 6},
    ]
    result_df = process_batch(new_rows)
    assert_rows(
        result_df, [(1, 2.0, False), (2, 4.0, False), (4, 50.0, False), (5, 3.0, True)]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/award_clean/quarantine")
    assert_rows(
        quarantined_df.select("record_id", "reason"), [(3, "no_name"), (6, "both")]
    )


def test_linear_repair_stream_reuses_initial_model(spark, tmp_path):
    def make_row(record_id, broad_impact):
        features = dict.fromkeys(catalog.IMPACT_FEATURES, 1) | {"patents": record_id}
        return {"record_id": record_id, **features, "broad_impact": broad_impact}

    def process_batch(rows):
        data_dir = write_dataset(tmp_path / "in", catalog.IMPACT_RANKINGS, rows)
        predictions_df = stream_linear_repair(spark, data_dir, str(tmp_path))
        return predictions_df.select("record_id", "prediction")

    process_batch([make_row(1, 10), make_row(2, 20), make_row(3, None)])
    delete_last_commits(tmp_path)
    result_df = process_batch([make_row(4, 9999), make_row(5, None), {"record_id": 6}])
    assert_rows(result_df, [(3, 30.0), (5, 50.0), (6, None)])


def test_duplicate_file_is_not_loaded_or_quarantined_twice(spark, tmp_path):
    # Synthetic input files. The second record's year has too many digits.
    content = f"{catalog.AWARD_RANKINGS.header}\n1,Ab,,,,,,,,2011\n2,Cod,,,,,,,,20111"
    valid = {"dataset": "award_rankings", "file_name": "a.csv", "content": content}
    headerless = {**valid, "content": "1,Ab"}
    for files in (
        [valid, valid, headerless],
        [valid, headerless, {**valid, "file_name": "b.csv"}],
    ):
        data_dir = write_dataset(tmp_path / "in", catalog.LANDED_FILES, files)
        df = stream_csv_intake(spark, data_dir, str(tmp_path))
    assert_rows(
        df.select("file_name", "university_name"), [("a.csv", "Ab"), ("b.csv", "Ab")]
    )
    quarantine = f"{tmp_path}/csv_intake/entries/outcome=quarantined"
    bad_records_df = spark.read.parquet(f"{quarantine}_record")
    assert_rows(bad_records_df.select("reason"), [("bad_number:year",)] * 2)
    assert_rows(
        spark.read.parquet(f"{quarantine}_file").select("reason"), [("bad_header",)]
    )


def test_stream_with_trigger_interval_ingests_files_until_stopped(spark, tmp_path):
    def write_input(ratio):
        rows = [{"year": 2011, "female_male_ratio": ratio}]
        return write_dataset(tmp_path / "in", catalog.TEACHING_RANKINGS, rows)

    with session_settings(
        spark, {STREAM_INTERVAL_SECONDS.name: "1"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_ratio_mode, spark, write_input("6:4"), str(tmp_path)
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_input("5:5")
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), [(2011, 2, 0, "5:5", 1, "5:5")])


@pytest.mark.parametrize("kept", ["fill_values", "checkpoints"])
def test_restart_fails_if_only_table_or_checkpoint_exists(spark, tmp_path, kept):
    data_dir = write_dataset(
        tmp_path / "in", catalog.TEACHING_RANKINGS, [{"year": 2011}]
    )
    stream_ratio_mode(spark, data_dir, str(tmp_path / "old"))
    shutil.copytree(
        tmp_path / "old/ratio_mode" / kept, tmp_path / "new/ratio_mode" / kept
    )
    with pytest.raises(CheckpointMismatchError):
        stream_ratio_mode(spark, data_dir, str(tmp_path / "new"))
