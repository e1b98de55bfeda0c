"""Helpers for comparing results against DuckDB or expected rows computed by a test."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gapwright.registry import Query, sql_for
from gapwright.sources.catalog import Dataset
from tests.made_up import ALL_DATASETS

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
}


def read_as_pandas(data_dir: str, dataset: Dataset) -> pd.DataFrame:
    """Read an entire dataset into a pandas DataFrame."""
    return pq.read_table(f"{data_dir}/{dataset.name}.parquet").to_pandas()


def least_squares(x, y) -> np.ndarray:
    """Fit least squares with NumPy and return the weights for ``x``, followed by the intercept."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)[0]
    return np.append(weights, y.mean() - weights @ x.mean(axis=0))


def predict_linear(coefficients: np.ndarray, x) -> np.ndarray:
    """Return predictions for ``x`` using coefficients from ``least_squares``."""
    return np.asarray(x, dtype=float) @ coefficients[:-1] + coefficients[-1]


def root_mean_square(errors) -> float:
    """Return the root mean square of the errors (RMSE)."""
    return float(np.sqrt(np.mean(np.square(errors))))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a statement in DuckDB, with the datasets in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for dataset in ALL_DATASETS:
        if (path := Path(data_dir) / f"{dataset.name}.parquet").exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {dataset.name} AS FROM '{files}'")
    return connection.sql(statement)


def assert_matches_sql(result_df: DataFrame, query: Query, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the query's reference SQL."""
    expected = run_sql(str(data_dir), sql_for(query))
    columns = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_rows(result_df, expected.fetchall())


def assert_rows(
    result_df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows equal ``expected`` in any order, with floats within ``tolerance``."""
    actual_rows = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by exact values first, since floats may differ by rounding error."""
    exact_values = [
        "" if isinstance(value, (float, list)) else repr(value) for value in row
    ]
    return exact_values, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
