"""Tests for the command-line interface."""

import pytest

from gapwright.cli import main
from gapwright.registry import all_queries


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_run_writes_report_and_job_outputs(spark, awkward_dir, tmp_path, capsys):
    for name in ("gap_count_distribution", "school_countries_publish_job"):
        main(["run", name, "--input", awkward_dir, "--output", str(tmp_path)])
    assert "row_share" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "gap_count_distribution")).count() == 10
    assert (tmp_path / "school_countries" / "_SUCCESS").exists()


def test_refresh_can_publish_part_files(spark, awkward_dir, tmp_path):
    main(["refresh", "--input", awkward_dir, "--output", str(tmp_path), "--part-files"])
    assert len(list((tmp_path / "attainment").glob("*.csv"))) > 1


def test_run_rejects_unknown_query_name():
    with pytest.raises(SystemExit):
        main(["run", "no_such_report", "--input", "anywhere"])


def test_missing_input_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no expenditure.parquet or expenditure.csv"):
        main(["run", "single_gap_rows", "--input", str(tmp_path)])


def test_profile_and_repair_accept_arbitrary_tables(spark, tmp_path, capsys):
    table = tmp_path / "towns.csv"
    recipe = tmp_path / "towns.toml"
    table.write_text("town,country\nAb,Ara\nCod,\n,Bel\n")
    recipe.write_text(
        'required = ["town"]\n[[repairs]]\nmethod = "mode"\ncolumn = "country"'
    )
    main(["profile", str(table), "--output", str(tmp_path / "profile")])
    assert "n_distinct" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "profile" / "missing")).count() == 2
    main(
        [
            "repair",
            str(table),
            "--recipe",
            str(recipe),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert capsys.readouterr().out == "towns: published 2 of 3 rows, filled 1 cells\n"
