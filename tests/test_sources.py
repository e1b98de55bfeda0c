"""Tests for CSV round trips, declared schemas, keyed tables, versioning and shared storage."""

import csv
import math
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from gapwright.errors import (
    SharedStorageNotConfiguredError,
    UnsafeOverwriteError,
    SchemaMismatchError,
)
from gapwright.session import session_settings
from gapwright.sources.catalog import AWARD_RANKINGS, EXPENDITURE, SCHOOL_COUNTRIES
from gapwright.sources.csv_files import read_csv, write_csv
from gapwright.sources.datasets import load, load_with_inferred_schema
from gapwright.sources.keyed_table import KeyedTable
from gapwright.storage.location import Location
from gapwright.storage.versions import latest_version, new_version
from gapwright.storage.workspace import (
    release_materialized,
    materialize,
    shared_folder,
    write_table,
)
from tests.comparing import assert_rows

MIXED_TYPES_SCHEMA = "a string, no int, x double, at timestamp_ntz, b string"


def make_edge_case_rows(alphabet: str) -> list[tuple]:
    rng = random.Random(alphabet)
    words = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(400)]
    strings = [None, ""] * 40 + words
    numbers = [None, math.nan, math.inf, -math.inf, 5e-324, 0.1 + 0.2, -1e300]
    timestamps = [None, datetime(2015, 3, 29, 2, 30, 1, 123456), datetime(1, 1, 1)]
    return [
        (
            rng.choice(strings),
            i,
            rng.choice(numbers),
            rng.choice(timestamps),
            rng.choice(strings),
        )
        for i in range(1500)
    ]


def list_csv_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("*.csv"))


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_csv_round_trip_preserves_all_values(spark, tmp_path, single_file, line_breaks):
    rows = make_edge_case_rows("a \",\\\t#'\0é😀\N{BYTE ORDER MARK}" + line_breaks) + [
        (None,) * 5
    ]
    written_df = write_csv(
        spark.createDataFrame(rows, MIXED_TYPES_SCHEMA),
        str(tmp_path / "out"),
        single_file,
    )
    assert_rows(written_df, rows, tolerance=0)
    assert_rows(
        read_csv(spark, str(tmp_path / "out"), MIXED_TYPES_SCHEMA), rows, tolerance=0
    )


@pytest.mark.parametrize("can_concatenate", [True, False])
@pytest.mark.parametrize("n_rows", [0, 1000])
def test_single_file_write_overwrites_output(
    spark, tmp_path, monkeypatch, can_concatenate, n_rows
):
    monkeypatch.setattr(Location, "can_concatenate", lambda _: can_concatenate)
    write_csv(spark.range(5000), str(tmp_path / "out"))
    write_csv(spark.range(n_rows), str(tmp_path / "out"), single_file=True)
    (output_file,) = list_csv_files(tmp_path)
    header, *lines = output_file.read_text().splitlines()
    assert (header, sorted(map(int, lines))) == ("id", list(range(n_rows)))
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_rows_matching_the_header_are_preserved(spark, tmp_path):
    rows = [("a", "b"), ("a", "b"), (None, None), (" ", " ")]
    assert_rows(
        write_csv(spark.createDataFrame(rows, ["a", "b"]), f"{tmp_path}/out", True),
        rows,
    )


@pytest.mark.parametrize("write", [write_csv, write_table])
@pytest.mark.parametrize("name", ["notes.txt", ".hidden", "_index", "part-00000.orc"])
def test_directory_with_unrelated_files_is_not_overwritten(
    spark, tmp_path, write, name
):
    (tmp_path / name).write_text("keep me")
    with pytest.raises(UnsafeOverwriteError):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / name).exists()


@pytest.mark.parametrize("end", ["\r", "\n", "\r\n"])
@pytest.mark.parametrize(
    ("name", "is_split"), [('Ara, "Rep."', True), ("Ara,\nRep.", False)]
)
def test_large_file_is_split_unless_records_are_multiline(
    spark, tmp_path, end, name, is_split
):
    quoted_field = '"' + name.replace('"', '""') + '"'
    records = ["no,name", *(f"{i},{quoted_field}" for i in range(2000))]
    (tmp_path / "in.csv").write_text(end.join(records), newline="")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_csv(spark, str(tmp_path / "in.csv"), "no int, name string")
        assert (
            df.selectExpr("spark_partition_id()").distinct().count() > 1
        ) == is_split
        assert_rows(df, [(i, name) for i in range(2000)])


def test_multiline_file_does_not_prevent_splitting_other_files(spark, tmp_path):
    (tmp_path / "plain one.csv").write_text("no,name\n" + "1,Ara\n" * 5000)
    (tmp_path / "broken [2].csv").write_text('no,name\n2,"Ara,\nRep."\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_csv(spark, str(tmp_path), "no int, name string")
        assert df.selectExpr("spark_partition_id()").distinct().count() > 2
        assert_rows(df, [(1, "Ara")] * 5000 + [(2, "Ara,\nRep.")])


def test_quoted_empty_numbers_are_null_but_non_numeric_values_fail(spark, tmp_path):
    def write_input(amount):
        with (tmp_path / "expenditure.csv").open("w", newline="") as file:
            records = [
                EXPENDITURE.header.split(","),
                ["Ara", "", "x", amount, *"11111"],
                [""] * 9,
            ]
            csv.writer(file, quoting=csv.QUOTE_ALL).writerows(records)

    write_input("1.5")
    expected = [("Ara", "", "x", 1.5, *[1] * 5), ("", "", "", *[None] * 6)]
    assert_rows(load(spark, str(tmp_path), EXPENDITURE).drop("record_id"), expected)
    assert_rows(
        load_with_inferred_schema(spark, str(tmp_path / "expenditure.csv")), expected
    )
    write_input("n/a")
    with pytest.raises(Exception, match="1995 must be double, not n/a"):
        load(spark, str(tmp_path), EXPENDITURE)


def test_only_intermediate_tables_can_be_released(spark, tmp_path):
    temp_df = materialize(spark.range(3))
    output_df = write_table(spark.range(3), str(tmp_path))
    files = [Path(uri.removeprefix("file://")) for uri in temp_df.inputFiles()]
    assert files[0].exists()
    release_materialized(temp_df)
    assert not files[0].parent.exists()
    with pytest.raises(KeyError):
        release_materialized(output_df)


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'name,1995,n\r"Ara, Rep.",4.5,1\rBel,,2', newline=""
    )
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [("name", "string"), ("1995", "double"), ("n", "int")]
    assert_rows(df, [("Ara, Rep.", 4.5, 1), ("Bel", None, 2)])


@pytest.mark.parametrize("end", ["\r", "\n", "\r\n"])
@pytest.mark.parametrize("start", ["", "\N{BYTE ORDER MARK}"])
def test_source_csv_loads_with_generated_record_ids(spark, tmp_path, start, end):
    records = [
        EXPENDITURE.header,
        '"Ara, Rep.",Every Level ,State,1.5,,,,,2',
        "  Bel,,,,,,,,",
    ]
    (tmp_path / "expenditure.csv").write_text(
        start + end.join(records), "utf-8", newline=""
    )
    df = load(spark, str(tmp_path), EXPENDITURE)
    assert dict(df.dtypes) == EXPENDITURE.types
    assert df.select("record_id").distinct().count() == 2
    assert_rows(
        df.drop("record_id"),
        [
            ("Ara, Rep.", "Every Level ", "State", 1.5, *[None] * 4, 2.0),
            ("  Bel", *[None] * 8),
        ],
    )


def test_received_at_is_set_from_file_metadata(spark, tmp_path):
    (tmp_path / "award_rankings.csv").write_text(
        f"{AWARD_RANKINGS.header}\n1,Ab,,,,,,,,2011\n"
    )
    assert load(spark, str(tmp_path), AWARD_RANKINGS).first().received_at.year >= 2025


def test_load_fails_on_missing_input_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load(spark, str(tmp_path), SCHOOL_COUNTRIES)
    (tmp_path / "school_countries.csv").write_text("school_name,nation\nAb,Ara\n")
    with pytest.raises(
        SchemaMismatchError, match="country is missing; nation is not declared"
    ):
        load(spark, str(tmp_path), SCHOOL_COUNTRIES)
    wrong_type_df = spark.createDataFrame(
        [("Ab", 1)], "school_name string, country int"
    )
    wrong_type_df.write.parquet(str(tmp_path / "school_countries.parquet"))
    with pytest.raises(SchemaMismatchError, match="country is int, not string"):
        load(spark, str(tmp_path), SCHOOL_COUNTRIES)


def test_load_fails_on_text_in_numeric_column(spark, tmp_path):
    (tmp_path / "expenditure.csv").write_text(
        f"{EXPENDITURE.header}\nAra,a,b,n/a,,,,,\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load(spark, str(tmp_path), EXPENDITURE)


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    def to_df(pairs):
        return spark.createDataFrame(pairs, "key int, value int")

    table = KeyedTable(spark, str(tmp_path), to_df([]).schema, ["key"], fold_after=3)
    expected = {}
    assert not table.exists() and table.read().isEmpty()
    for step in range(5):
        changes = {step: step, None: step, 0: None if step % 2 else step}
        table.upsert(to_df(list(changes.items())))
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert {Path(file).parent.name[-9:] for file in table.read().inputFiles()} == {
        "0003-full",
        "4-changes",
    }


def test_keyed_table_ignores_failed_and_replayed_upserts(spark, tmp_path):
    initial_df = spark.range(3).selectExpr("id", "id AS value")
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, ["id"])
    table.upsert(initial_df, version=0)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(initial_df.selectExpr("id", "9 div id AS value"), version=1)
    table.upsert(initial_df.selectExpr("id", "-id AS value"), version=0)
    assert_rows(table.read(), [(0, 0), (1, 1), (2, 2)])
    table.upsert(initial_df.selectExpr("id", "2 * id AS value"), version=1)
    assert_rows(table.read(), [(0, 0), (1, 2), (2, 4)])


def test_latest_version_ignores_uncommitted_version(spark, tmp_path):
    store = Location(spark, str(tmp_path))
    with new_version(store) as version:
        (version / "model.json").write_json({"good": True})
    with pytest.raises(RuntimeError), new_version(store) as version:
        (version / "model.json").write_json({"good": False})
        raise RuntimeError("stopped")
    assert (latest_version(store) / "model.json").read_json() == {"good": True}


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_storage(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SharedStorageNotConfiguredError):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
