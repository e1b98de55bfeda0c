"""Imputation by chained regressions, for rows that lack several columns.

Gaps start at their column's mean. Each sweep then refits every column on the current values of the
others and replaces its gaps with the predictions.

Done literally, that is a scan per column and sweep. But rows with the same pattern of gaps go
through the same linear steps, so their current values are one linear map of their given values.
One scan for each pattern's moments is therefore enough to derive every regression, and a second
one applies the maps.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import count_true, finite_or_null, finite_mask
from gapwright.operators.lookup import Lookup
from gapwright.operators.moments import MOMENT_COLUMNS, Moments, group_moments
from gapwright.session import register_module_by_value

register_module_by_value(__name__)

Batches = Iterable[pa.RecordBatch]


class _ImputationStep(NamedTuple):
    """In ``sweep``, the gaps of ``column`` take a weight for each column, and then a constant."""

    sweep: int
    column: int
    formula: np.ndarray


class ChainedImputation:
    """Fills every null, NaN or infinite cell of ``columns``; given values never change.

    Rows and columns without any value take no part and come back null.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], sweeps: int = 5):
        self._columns = columns
        self._kept = df.columns
        self._sweeps = sweeps
        numbers = {name: finite_or_null(name) for name in columns}
        self._rows = df.withColumns({"_pattern": finite_mask(columns), **numbers})
        pattern = F.col("_pattern")
        moments = group_moments(
            self._rows.filter(pattern.contains("1")), columns, pattern
        )
        self._patterns = Lookup(moments, ["group"])
        # Moments that are small enough to be broadcast are fetched, which saves a job per step.
        self._fetched = (
            self._patterns.table.toArrow() if self._patterns.is_small else None
        )
        self._steps: list[_ImputationStep] = []
        for sweep in range(sweeps + 1):
            for column in range(len(columns)):
                self._add_step(sweep, column)

    @property
    def rows(self) -> DataFrame:
        """The completed rows, with n_filled."""
        targets = {self._columns[step.column]: step.column for step in self._steps}
        filled = {
            name: F.coalesce(name, self._evaluate(place))
            for name, place in targets.items()
        }
        takes_part = F.isnotnull("_formulas")
        n_filled = count_true(takes_part & F.isnull(name) for name in targets)
        completed = self._with_formulas(_final_maps).withColumns(
            {**filled, "n_filled": n_filled}
        )
        return completed.select(*self._kept, "n_filled")

    @property
    def convergence(self) -> DataFrame:
        """The largest_change of a filled cell in each sweep."""
        targets = sorted({step.column for step in self._steps})
        is_filled = count_true(F.isnull(self._columns[place]) for place in targets) > 0
        rows = self._with_formulas(_map_changes).filter(
            F.isnotnull("_formulas") & is_filled
        )
        sweeps = rows.withColumn("_sweep", F.explode(F.lit(list(range(self._sweeps)))))
        first = F.col("_sweep") * len(self._columns)
        changes = F.array(
            F.lit(0.0), *(F.abs(self._evaluate(first + place)) for place in targets)
        )
        by_sweep = sweeps.groupBy((F.col("_sweep") + 1).alias("sweep"))
        return by_sweep.agg(F.max(F.array_max(changes)).alias("largest_change"))

    def _add_step(self, sweep: int, column: int) -> None:
        """Fit a column on the rows that have it; before the first sweep, by its mean alone."""
        pool = partial(_training_moments, tuple(self._steps), column)
        if self._fetched is None:
            parts = (
                self._patterns.table.mapInArrow(pool, MOMENT_COLUMNS)
                .toArrow()
                .to_batches()
            )
        else:
            parts = pool(self._fetched.to_batches())
        if found := [Moments.from_arrow(part) for part in parts if len(part)]:
            training = Moments.pooled(*found)
            by_mean = np.zeros(len(self._columns)), training.means[0, column]
            fit = training.least_squares(column) if sweep else by_mean
            self._steps.append(_ImputationStep(sweep, column, np.append(*fit)))

    def _with_formulas(self, choose: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """The rows, each with the chosen maps of its pattern as one array, ``_formulas``."""
        listing = partial(_build_formula_batches, tuple(self._steps), choose)
        schema = "_pattern string, _formulas array<double>"
        formulas = self._patterns.table.mapInArrow(listing, schema)
        return Lookup(formulas, ["_pattern"]).attach(self._rows)

    def _evaluate(self, formula: Column | int) -> Column:
        terms = [*map(F.zeroifnull, self._columns), F.lit(1.0)]
        return sum(
            F.get("_formulas", formula * len(terms) + at) * x
            for at, x in enumerate(terms)
        )


def impute_chained(
    df: DataFrame, columns: Sequence[str], sweeps: int = 5
) -> ChainedImputation:
    """Fit the regressions of all sweeps, whatever the number of patterns of gaps."""
    return ChainedImputation(df, columns, sweeps)


def fill_with_chained_regressions(
    df: DataFrame, columns: Sequence[str], sweeps: int = 5
) -> DataFrame:
    """The completed rows of ``impute_chained``."""
    return impute_chained(df, columns, sweeps).rows


def _iter_pattern_slices(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few patterns at a time, as their maps are large, with a mask of their gaps."""
    for batch in batches:
        for start in range(0, len(batch), 1024):
            patterns = batch.slice(start, 1024)
            yield patterns, np.array(
                list(map(list, patterns["group"].to_pylist()))
            ) == "0"


def _maps_by_sweep(gaps: np.ndarray, steps: Sequence[_ImputationStep]) -> np.ndarray:
    """Per sweep and pattern, the map from a row's given values and 1 to its current values."""
    maps = np.tile(np.eye(gaps.shape[1] + 1), (len(gaps), 1, 1))
    history = [maps]
    for sweep, column, formula in steps:
        if sweep == len(history):
            history.append(maps := maps.copy())
        maps[gaps[:, column], column] = formula @ maps[gaps[:, column]]
    return np.array(history)[:, :, :-1]


def _final_maps(history: np.ndarray) -> np.ndarray:
    return history[-1]


def _map_changes(history: np.ndarray) -> np.ndarray:
    return np.diff(history, axis=0).swapaxes(0, 1)


def _training_moments(
    steps: Sequence[_ImputationStep], column: int, batches: Batches
) -> Batches:
    """The pooled moments of the current values in the rows that have ``column``, if any do."""
    pooled = []
    for patterns, gaps in _iter_pattern_slices(batches):
        if (knows := ~gaps[:, column]).any():
            given = Moments.from_arrow(patterns)[knows]
            maps = _maps_by_sweep(gaps[knows], steps)[-1]
            weights = maps[:, :, :-1]
            constants = maps[:, :, -1]
            means = (weights @ given.means[:, :, None])[:, :, 0] + constants
            covariances = weights @ given.covariances @ weights.swapaxes(1, 2)
            pooled = [Moments(given.n_rows, means, covariances).pooled(*pooled)]
    yield from map(Moments.to_arrow, pooled)


def _build_formula_batches(
    steps: Sequence[_ImputationStep],
    choose: Callable[[np.ndarray], np.ndarray],
    batches: Batches,
) -> Batches:
    for patterns, gaps in _iter_pattern_slices(batches):
        formulas = choose(_maps_by_sweep(gaps, steps)).reshape(len(gaps), -1)
        yield pa.record_batch(
            {"_pattern": patterns["group"], "_formulas": list(formulas)}
        )
