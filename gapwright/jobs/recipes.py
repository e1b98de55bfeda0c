"""Profile, repair and publish a table that is not in the catalog, as configured by a recipe.

A recipe is a TOML file. Rows missing a required value are dropped, and then the repairs run in
order. Each repair names one of ``METHODS``; its other keys are that function's arguments::

    required = ["university_name", "award"]
    single_file = true

    [[repairs]]
    method = "mean"
    column = "ns"

    [[repairs]]
    method = "regression"
    target = "total_score"
    features = ["award", "ns", "pub"]
"""

import inspect
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.errors import InvalidRecipeError
from gapwright.jobs.profiling import table_reports
from gapwright.jobs.publishing import CleaningResult, DatasetJob, PublishResult
from gapwright.models.backtest import Repair, holdout_errors
from gapwright.models.chained import fill_with_chained_regressions
from gapwright.models.forest import fill_with_forests
from gapwright.models.linear import fill_with_group_regressions, fill_with_regression
from gapwright.models.matching import fill_with_matches
from gapwright.operators import fill
from gapwright.operators.missing import missing_counts, split_complete
from gapwright.operators.reshape import union_tables
from gapwright.sources.catalog import Dataset

METHODS = {
    "constants": fill.fill_with_constants,
    "mean": fill.fill_with_mean,
    "mode": fill.fill_with_mode,
    "group_means": fill.fill_with_group_means,
    "group_median": fill.fill_with_group_median,
    "group_mode": fill.fill_with_group_mode,
    "history": fill.fill_from_history,
    "regression": fill_with_regression,
    "group_regressions": fill_with_group_regressions,
    "chained_regressions": fill_with_chained_regressions,
    "matches": fill_with_matches,
    "forests": fill_with_forests,
}

# Maps each model-based method to the argument that names its target columns.
MODEL_TARGETS = {
    "regression": "target",
    "group_regressions": "target",
    "chained_regressions": "columns",
    "matches": "target",
    "forests": "targets",
}
_COLUMN_ARGUMENTS = frozenset(
    {
        "column",
        "columns",
        "constants",
        "by",
        "entity",
        "period",
        "target",
        "targets",
        "features",
    }
)

# Input columns get this prefix during repair to avoid collisions with columns that repairs add.
_ORIGINAL_PREFIX = "_own_"


@dataclass(frozen=True)
class RecipeStep:
    """One of ``METHODS`` with its arguments."""

    method: str
    arguments: Mapping[str, Any]

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise InvalidRecipeError(
                f"the method {self.method!r} is not one of {', '.join(METHODS)}"
            )
        inspect.signature(METHODS[self.method]).bind(df=None, **self.arguments)

    def repair_for(self, table: DataFrame) -> Repair:
        """Return this step as a transform that operates on the table's prefixed columns."""

        def add_prefix(names: Any) -> Any:
            if isinstance(names, Mapping):
                return {add_prefix(name): value for name, value in names.items()}
            if isinstance(names, (list, tuple)):
                return list(map(add_prefix, names))
            if names not in table.columns:
                raise InvalidRecipeError(
                    f"the table has no column {names!r} for {self.method}"
                )
            return _ORIGINAL_PREFIX + names

        column_args = _COLUMN_ARGUMENTS & self.arguments.keys()
        prefixed_args = {name: add_prefix(self.arguments[name]) for name in column_args}
        return partial(METHODS[self.method], **{**self.arguments, **prefixed_args})

    @property
    def modelled(self) -> list[str]:
        """The columns that this step predicts with a model."""
        targets = self.arguments.get(MODEL_TARGETS.get(self.method), [])
        return [targets] if isinstance(targets, str) else list(targets)


@dataclass(frozen=True)
class Recipe:
    """A cleaning configuration: required columns, repair steps and output file layout."""

    required: Sequence[str] = ()
    repairs: Sequence[RecipeStep] = ()
    single_file: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.required, str):
            raise InvalidRecipeError(
                f"required must be a list, such as [{self.required!r}]"
            )

    @classmethod
    def from_toml(cls, text: str) -> "Recipe":
        """Parse a recipe. If it is invalid, raise ``InvalidRecipeError`` before reading data."""
        try:
            config = tomllib.loads(text)
            steps = config.pop("repairs", [])
            repairs = [
                RecipeStep(step.pop("method", None), step) for step in map(dict, steps)
            ]
            return cls(repairs=repairs, **config)
        except (tomllib.TOMLDecodeError, TypeError) as exc:
            raise InvalidRecipeError(str(exc)) from exc

    def publish(self, table: DataFrame, name: str, output_dir: str) -> PublishResult:
        """Write the repaired table to ``<name>/`` as CSV, and reports to ``reports/<name>/``."""
        dataset = Dataset(name, dict(table.dtypes))
        job = DatasetJob(dataset, table_reports, self.clean, self.single_file)
        return job.publish(table, output_dir)

    def clean(self, table: DataFrame) -> CleaningResult:
        """Drop rows missing required values, apply the repairs and report remaining missing values.

        Each model is also fitted with 20% of the known values held out, to report holdout errors.
        """
        if unknown_columns := [
            column for column in self.required if column not in table.columns
        ]:
            raise InvalidRecipeError(
                f"the table has no column {unknown_columns[0]!r} to require"
            )
        df, dropped_df = (
            split_complete(table, self.required) if self.required else (table, None)
        )
        prefixed_columns = [_ORIGINAL_PREFIX + column for column in table.columns]
        error_reports = []
        df = df.toDF(*prefixed_columns).withColumn("_n_filled", F.lit(0))
        for step in self.repairs:
            repair = step.repair_for(table)
            if step.modelled:
                errors_df = holdout_errors(
                    df,
                    {name: _ORIGINAL_PREFIX + name for name in step.modelled},
                    repair,
                )
                error_reports.append(
                    errors_df.select(F.lit(step.method).alias("method"), "*")
                )
            repaired_df = repair(df)
            n_filled = F.col("_n_filled") + _cells_filled(repaired_df)
            df = repaired_df.select(*prefixed_columns, n_filled.alias("_n_filled"))
        df = df.toDF(*table.columns, "_n_filled")
        reports = {"gaps_left": missing_counts(df, table.columns)}
        if error_reports:
            reports["holdout_errors"] = union_tables(error_reports)
        return CleaningResult(df, reports, dropped_df, filled="_n_filled")


def _cells_filled(repaired_df: DataFrame) -> Column:
    """Count filled cells per row. Every fill method adds either n_filled or filled_from."""
    if "n_filled" in repaired_df.columns:
        return F.col("n_filled")
    return (~F.col("filled_from").isin("given", "none")).cast("int")
