"""Run a corpus query on a folder of tables and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from gapwright.llm import queries
from gapwright.session import build_session
from gapwright.storage.workspace import write_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m gapwright.llm", description=__doc__
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet etc."
    )
    parser.add_argument(
        "--output", required=True, help="the result goes to a subfolder of this"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.name](build_session(args.name), args.input)
    write_table(result_df, f"{args.output}/{args.name}").show(5)


if __name__ == "__main__":
    main()
