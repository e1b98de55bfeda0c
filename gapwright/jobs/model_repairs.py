"""Impute missing values in any table with models evaluated on a holdout set."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.errors import InvalidRecipeError
from gapwright.functions.missing import all_finite, is_missing
from gapwright.functions.splits import is_held_out_md5
from gapwright.jobs.publishing import CleaningResult, DatasetJob, PublishResult
from gapwright.models.forest import TrainingSet
from gapwright.models.linear import fit_linear
from gapwright.models.metrics import rmse
from gapwright.operators.fill import fill_missing, finite_mean
from gapwright.operators.reshape import aggregate_per_column
from gapwright.session import map_concurrently
from gapwright.sources.catalog import AWARD_RANKINGS, Dataset
from gapwright.sources.datasets import load
from gapwright.storage.workspace import materialize, output_folder


@dataclass(frozen=True)
class ModelRepair:
    """An imputation spec: target column, feature columns and model type ('linear' or 'forest')."""

    target: str
    features: Sequence[str]
    model: str

    def __post_init__(self) -> None:
        if self.model not in ("linear", "forest"):
            raise InvalidRecipeError(
                f"the model {self.model!r} is neither 'linear' nor 'forest'"
            )


AWARD_FEATURES = ("alumni", "hici", "pub", "pcp")
AWARD_REPAIRS = (
    ModelRepair("ns", AWARD_FEATURES, "linear"),
    ModelRepair("award", AWARD_FEATURES, "forest"),
)


def recipe_repair_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the award ranking with ns and award imputed, and report each model's holdout error.

    The train/test split is by school, so no model is evaluated on a school it was trained on.
    """
    rankings_df = load(spark, data_dir, AWARD_RANKINGS)
    destination = output_folder(spark, output_dir, "award-repair")
    result = repair_and_publish(
        rankings_df, AWARD_REPAIRS, "university_name", "award_repaired", destination
    )
    # Safe to collect: the report has one row per repair.
    metrics_by_target = {
        row.column_name: row for row in result.reports["repairs"].collect()
    }
    targets = [repair.target for repair in AWARD_REPAIRS]
    error_columns = {
        f"{target}_{metric}": F.lit(metrics_by_target[target][metric]).cast("double")
        for target in targets
        for metric in ("rmse", "baseline_rmse")
    }
    return result.cleaned.select("record_id", *targets).withColumns(error_columns)


def repair_and_publish(
    table: DataFrame,
    repairs: Sequence[ModelRepair],
    hold_out_by: str,
    name: str,
    output_dir: str,
) -> PublishResult:
    """Write the repaired table to ``<name>/`` as CSV, and a report to ``reports/<name>/repairs``.

    20% of the ``hold_out_by`` values are held out. For each target, the report contains n_train,
    n_test, the RMSE of the model and of a training-mean baseline, and the counts of filled and
    remaining missing values.
    """
    clean = partial(_apply_model_repairs, repairs=repairs, hold_out_by=hold_out_by)
    job = DatasetJob(Dataset(name, dict(table.dtypes)), lambda _: {}, clean)
    return job.publish(table, output_dir)


def _apply_model_repairs(
    table: DataFrame, repairs: Sequence[ModelRepair], hold_out_by: str
) -> CleaningResult:
    aliases = {name: f"_column{index}" for index, name in enumerate(table.columns)}
    split_key = F.coalesce(F.col(aliases[hold_out_by]).cast("string"), F.lit(""))
    df = table.toDF(*aliases.values()).withColumn("_key", split_key)
    is_holdout = is_held_out_md5("_key")
    features_by_target = {
        repair.target: [aliases[name] for name in repair.features] for repair in repairs
    }

    def train_model(repair: ModelRepair) -> tuple:
        target = aliases[repair.target]
        features = features_by_target[repair.target]
        train_df = df.filter(all_finite([*features, target]) & ~is_holdout)
        if repair.model == "forest":
            forest = TrainingSet(train_df, [*features, target]).fit(target)
            return forest.predict, forest.mean
        model = fit_linear(train_df, target, features)
        return lambda df, output_col: df.withColumn(
            output_col, model.predict()
        ), finite_mean(train_df, target)

    scored_df, means, predictions = df, {}, {}
    for name, (predict, mean) in zip(
        features_by_target, map_concurrently(table.sparkSession, train_model, repairs)
    ):
        scored_df, means[name] = predict(scored_df, f"_guess{aliases[name]}"), F.lit(
            mean
        ).cast("double")
        predictions[aliases[name]] = F.when(
            all_finite(features_by_target[name]), F.col(f"_guess{aliases[name]}")
        )
    scored_df = materialize(scored_df)

    def build_metrics(name: str) -> dict:
        target = aliases[name]
        is_complete = all_finite([*features_by_target[name], aliases[name]])
        test_label = F.when(is_complete & is_holdout, F.col(target))
        is_target_missing = is_missing(df, target)
        return {
            "n_train": F.count_if(is_complete & ~is_holdout),
            "n_test": F.count(test_label),
            "rmse": rmse(predictions[target], test_label),
            "baseline_rmse": rmse(means[name], test_label),
            "n_filled": F.count_if(is_target_missing & predictions[target].isNotNull()),
            "n_left": F.count_if(is_target_missing & predictions[target].isNull()),
        }

    filled_df = fill_missing(scored_df, predictions).select(
        *aliases.values(), "n_filled"
    )
    reports = {
        "repairs": aggregate_per_column(scored_df, features_by_target, build_metrics)
    }
    return CleaningResult(
        filled_df.toDF(*table.columns, "_n_filled"), reports, filled="_n_filled"
    )
