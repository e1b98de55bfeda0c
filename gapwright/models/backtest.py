"""Backtesting of imputation methods on held-out values."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import finite_or_null
from gapwright.functions.splits import assign_fold, is_held_out
from gapwright.models.metrics import mae, rmse
from gapwright.operators.reshape import (
    alias_all,
    aggregate_per_column,
    union_with_label,
)
from gapwright.session import map_by_key

Repair = Callable[[DataFrame], DataFrame]


def compare_repairs(
    df: DataFrame, column: str, held_out: Column, repairs: Mapping[str, Repair]
) -> DataFrame:
    """Mask ``column`` in the ``held_out`` rows, impute it with each method, and report the errors.

    n_test counts the masked values and n_filled those a method imputed. ``bias`` is the mean error.
    spread_kept is the ratio of imputed to actual standard deviation, which is 0 for mean
    imputation. min_filled and max_filled show whether imputed values fall outside the valid range.
    """
    masked_value = F.when(held_out, None).otherwise(F.col(column))
    masked_df = df.withColumns(
        {"_actual": F.when(held_out, finite_or_null(column)), column: masked_value}
    )
    filled = F.col(column).cast("double")
    actual = F.col("_actual")
    actual_stddev = F.stddev_pop(F.when(filled.isNotNull(), actual))
    metrics = {
        "n_test": F.count("*"),
        "n_filled": F.count(filled),
        "rmse": rmse(filled, actual),
        "mae": mae(filled, actual),
        "bias": F.avg(filled - actual),
        "spread_kept": F.try_divide(F.stddev_pop(filled), actual_stddev),
        "min_filled": F.min(filled),
        "max_filled": F.max(filled),
    }

    def evaluate_method(method: str) -> DataFrame:
        return (
            repairs[method](masked_df)
            .filter(actual.isNotNull())
            .agg(*alias_all(metrics))
        )

    return union_with_label(
        map_by_key(df.sparkSession, evaluate_method, repairs), "method"
    )


def holdout_errors(
    df: DataFrame, targets: Mapping[str, str], repair: Repair
) -> DataFrame:
    """Mask one target per row in a 20% holdout, run ``repair`` once, and report the errors.

    ``targets`` maps each column_name in the report to its source column. Rows are split by content
    hash, so a duplicate row cannot leak a held-out value. spread is the baseline error from
    predicting the mean of the held-out values.
    """
    hashed_df = df.withColumn("_draw", F.xxhash64(F.to_json(F.struct("*"))))
    fold = F.when(is_held_out("_draw"), assign_fold("_draw", len(targets), seed=1))
    masking_exprs = {}
    for i, column in enumerate(targets.values()):
        masking_exprs[f"_actual_{column}"] = F.when(fold == i, finite_or_null(column))
        masking_exprs[column] = F.when(fold == i, None).otherwise(F.col(column))

    def build_metrics(name: str) -> dict[str, Column]:
        filled = finite_or_null(targets[name])
        actual = F.col(f"_actual_{targets[name]}")
        return {
            "n_test": F.count(actual),
            "n_filled": F.count(filled - actual),
            "rmse": rmse(filled, actual),
            "mae": mae(filled, actual),
            "spread": F.stddev_pop(F.when(filled.isNotNull(), actual)),
        }

    return aggregate_per_column(
        repair(hashed_df.withColumns(masking_exprs)), targets, build_metrics
    )
