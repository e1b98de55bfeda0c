"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from gapwright.session import build_session, session_settings
from gapwright.settings import (
    BROADCAST_BYTES,
    HOT_KEYS,
    LARGE_FILE_BYTES,
    ROWS_PER_TASK,
)
from tests import made_up

# The tests run thousands of tiny jobs, which finish before the optimising JIT compiler pays off.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "gapwright-tests",
        {
            # Retry a failed task once, to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of raw sample datasets, as delivered by publishers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case datasets with nulls, NaN, infinities, duplicates and unusual text."""
    return made_up.write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Run a test against both the sample and the edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty version of every dataset and return the directory."""
    directory = tmp_path_factory.mktemp("empty")
    for dataset in made_up.ALL_DATASETS:
        made_up.write_dataset(directory, dataset, [])
    return str(directory)


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins for lookups and set the number of hot keys to two."""
    settings = {
        BROADCAST_BYTES.name: "0",
        HOT_KEYS.name: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def with_small_tasks(spark):
    """Lower the per-task row and byte limits so that test data is split across tasks."""
    with session_settings(
        spark, {ROWS_PER_TASK.name: "10", LARGE_FILE_BYTES.name: "150"}
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def any_lookup_size(request):
    """Run a test with both broadcast and shuffle joins for lookups."""
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture(params=["whole", "split"])
def any_task_size(request):
    """Run a test with groups that fit in one task, then with groups split across tasks."""
    if request.param == "split":
        request.getfixturevalue("with_small_tasks")
