"""Registry of reports, jobs and streams, and their equivalent SQL statements."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = ("gapwright.plans", "gapwright.jobs", "gapwright.streaming")


def all_queries() -> dict[str, Query]:
    """Discover the public functions in ``PACKAGES`` that require only ``spark`` and ``data_dir``."""
    queries = {}
    for package in PACKAGES:
        for module_info in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), _is_query
            ):
                if function.__module__ == module_info.name:
                    queries[name] = function
    return queries


def sql_for(query: Query) -> str | None:
    """Return the DuckDB statement equivalent to ``query``, or None if there is none.

    It is stored in ``sql/`` next to the query's module and reads views named after the datasets.
    """
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]
