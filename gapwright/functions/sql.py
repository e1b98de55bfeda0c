"""Helpers for building expressions over many columns.

PySpark makes a JVM call for every operator and literal in a ``Column``, which adds up to seconds
over dozens of columns. A SQL expression string needs only one call.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array expression that Spark constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
