"""Profile, repair, publish and compare university rankings and education figures on Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path, PurePosixPath

from gapwright.errors import GapwrightError
from gapwright.jobs.profiling import table_reports
from gapwright.jobs.publishing import JobOptions
from gapwright.jobs.recipes import Recipe
from gapwright.jobs.refresh import refresh_all_datasets
from gapwright.registry import all_queries
from gapwright.session import build_session
from gapwright.settings import STREAM_INTERVAL_SECONDS
from gapwright.sources.datasets import load_with_inferred_schema
from gapwright.storage.workspace import write_table, write_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gapwright").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (GapwrightError, FileNotFoundError) as exc:
        raise SystemExit(f"gapwright: {exc}") from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gapwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    list_parser = subparsers.add_parser(
        "list", help="list all reports, jobs and streams"
    )
    list_parser.set_defaults(command=_list_queries)

    run_parser = subparsers.add_parser(
        "run", help="run one report, job or stream and show its first rows"
    )
    run_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="a name from 'list'"
    )
    run_parser.add_argument(
        "--input", required=True, help="folder that holds the datasets"
    )
    run_parser.add_argument(
        "--output", help="folder to write to; a report is stored there as Parquet"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to show"
    )
    run_parser.add_argument(
        "--follow",
        type=int,
        metavar="SECONDS",
        help="keep a stream running, at this interval",
    )
    run_parser.set_defaults(command=_run_query)

    refresh_parser = subparsers.add_parser(
        "refresh", help="clean and publish all seven datasets"
    )
    refresh_parser.add_argument(
        "--input", required=True, help="folder that holds the datasets"
    )
    refresh_parser.add_argument("--output", required=True, help="folder to publish to")
    refresh_parser.set_defaults(command=_run_refresh)

    for subparser in (run_parser, refresh_parser):
        subparser.add_argument(
            "--part-files",
            action="store_true",
            help="publish many files, never exactly one",
        )
        subparser.add_argument(
            "--keep-extra-columns",
            action="store_true",
            help="publish undeclared columns unchanged",
        )

    profile_parser = subparsers.add_parser(
        "profile", help="describe any CSV or Parquet table"
    )
    profile_parser.add_argument(
        "table", help="a Parquet table, or a CSV file or folder named *.csv"
    )
    profile_parser.add_argument(
        "--output", help="folder to store the reports in as Parquet"
    )
    profile_parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows per report"
    )
    profile_parser.set_defaults(command=_run_profile)

    repair_parser = subparsers.add_parser(
        "repair", help="repair any table by a recipe and publish it"
    )
    repair_parser.add_argument(
        "table", help="a Parquet table, or a CSV file or folder named *.csv"
    )
    repair_parser.add_argument(
        "--recipe", required=True, type=Path, help="a TOML file; see the README"
    )
    repair_parser.add_argument("--output", required=True, help="folder to publish to")
    repair_parser.set_defaults(command=_run_repair)
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    settings = (
        {STREAM_INTERVAL_SECONDS.name: str(arguments.follow)}
        if arguments.follow
        else {}
    )
    query = all_queries()[arguments.name]
    spark = build_session(arguments.name, settings)
    query_params = inspect.signature(query).parameters
    if "options" in query_params:
        result_df = query(
            spark,
            arguments.input,
            arguments.output,
            options=_build_job_options(arguments),
        )
    elif "output_dir" in query_params:
        result_df = query(spark, arguments.input, output_dir=arguments.output)
    else:
        result_df = query(spark, arguments.input)
        if arguments.output:
            result_df = write_table(result_df, f"{arguments.output}/{arguments.name}")
    result_df.show(arguments.show, truncate=False)


def _run_refresh(arguments: argparse.Namespace) -> None:
    spark = build_session("refresh")
    options = _build_job_options(arguments)
    summary_df = refresh_all_datasets(
        spark, arguments.input, arguments.output, options=options
    )
    summary_df.show(truncate=False)


def _build_job_options(arguments: argparse.Namespace) -> JobOptions:
    return JobOptions(arguments.part_files, arguments.keep_extra_columns)


def _run_profile(arguments: argparse.Namespace) -> None:
    reports = table_reports(
        load_with_inferred_schema(build_session("profile"), arguments.table)
    )
    if arguments.output:
        reports = write_tables(reports, arguments.output)
    for name, report_df in reports.items():
        print(name)
        report_df.show(arguments.show, truncate=40)


def _run_repair(arguments: argparse.Namespace) -> None:
    recipe = Recipe.from_toml(arguments.recipe.read_text(encoding="utf-8"))
    input_df = load_with_inferred_schema(build_session("repair"), arguments.table)
    summary = recipe.publish(
        input_df, PurePosixPath(arguments.table).stem, arguments.output
    ).account
    print(
        f"{summary.dataset}: published {summary.rows_out} of {summary.rows_in} rows, "
        f"filled {summary.cells_filled} cells"
    )
