"""Jobs that fit and save models, so that later runs can predict without retraining.

Each run adds a new numbered version under ``models/``. Earlier versions stay usable meanwhile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwright.functions.missing import all_finite
from gapwright.functions.sql import constant_array
from gapwright.models.forest import (
    Forest,
    ForestParams,
    TrainingSet,
    cross_validate,
    fit_forests,
    predict_single_missing,
)
from gapwright.models.linear import LinearModel, fit_linear
from gapwright.models.metrics import r_squared, rmse
from gapwright.operators.reshape import column_name_to_year, alias_all
from gapwright.plans.rules import (
    REPAIRED_YEARS,
    filter_complete_expenditure,
    has_expenditure_key,
)
from gapwright.session import cached, map_by_key, map_concurrently
from gapwright.sources.catalog import (
    EXPENDITURE,
    EXPENDITURE_KEY,
    EXPENDITURE_YEARS,
    IMPACT_FEATURES,
    IMPACT_RANKINGS,
)
from gapwright.sources.datasets import load
from gapwright.storage.location import Location
from gapwright.storage.versions import latest_version, new_version
from gapwright.storage.workspace import output_folder, write_table

IMPACT_MODEL = "models/broad_impact"
EXPENDITURE_FORESTS = "models/expenditure_forests"
TUNED_FORESTS = "models/tuned_expenditure_forests"

TUNING_SHAPES = tuple(
    ForestParams(n_trees, depth) for n_trees in (20, 40) for depth in (5, 8)
)


def linear_model_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the linear model for broad_impact; return its coefficients and fit metrics."""
    rankings_df = load(spark, data_dir, IMPACT_RANKINGS)
    model = fit_linear(rankings_df, "broad_impact", IMPACT_FEATURES)
    destination = output_folder(spark, output_dir, "impact-model")
    with new_version(Location(spark, destination) / IMPACT_MODEL) as version:
        model.save(version / "model.json")

    terms = {**model.weights, "intercept": model.intercept}
    names = constant_array(terms, "string")
    weights = constant_array(terms.values(), "double")
    predicted = model.formula()
    actual = F.col("broad_impact")
    metrics = {
        "n_train": F.count("*"),
        "rmse": rmse(predicted, actual),
        "r2": r_squared(predicted, actual),
    }
    metrics_df = rankings_df.filter(all_finite([*IMPACT_FEATURES, "broad_impact"])).agg(
        *alias_all(metrics)
    )
    return metrics_df.filter(F.col("n_train") > 0).select(
        F.explode(F.map_from_arrays(names, weights)).alias("term", "coefficient"),
        *metrics,
    )


def stored_impact_model(spark: SparkSession, output_dir: str) -> LinearModel:
    """Load the latest model that ``linear_model_coefficients`` saved in ``output_dir``."""
    version = latest_version(Location(spark, output_dir) / IMPACT_MODEL)
    return LinearModel.load(version / "model.json")


def forest_gap_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Save a random forest per expenditure year and use them to impute rows missing a single year.

    The predictions include their row's full key and are written to ``expenditure_repairs``. If
    ``retrain`` is false, the forests saved in ``output_dir`` by an earlier run are used.
    """
    destination = output_folder(spark, output_dir, "expenditure-forests")
    model_dir = Location(spark, destination) / EXPENDITURE_FORESTS
    year_columns = list(EXPENDITURE_YEARS)
    valid_df = load(spark, data_dir, EXPENDITURE).filter(has_expenditure_key())
    if retrain:
        save_forests(fit_forests(valid_df, year_columns, year_columns), model_dir)
    predictions_df = column_name_to_year(
        predict_single_missing(valid_df, load_forests(model_dir)), EXPENDITURE_YEARS
    )
    repairs_df = predictions_df.select(
        "record_id", *EXPENDITURE_KEY, "year", "prediction", "n_train"
    )
    return write_table(repairs_df, f"{destination}/expenditure_repairs")


def forest_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shapes: Sequence[ForestParams] = TUNING_SHAPES,
) -> DataFrame:
    """Tune tree count and depth for each repaired expenditure year by 3-fold cross-validation.

    Returns cv_rmse for every year and hyperparameter combination. is_best marks each year's lowest
    error, with ties going to the smaller forest; that model is refitted on all complete rows and
    saved.
    """
    year_columns = list(EXPENDITURE_YEARS)
    complete_df = filter_complete_expenditure(
        load(spark, data_dir, EXPENDITURE)
    ).select("record_id", *year_columns)
    rank_window = Window.partitionBy("column_name").orderBy(
        F.asc_nulls_last("cv_rmse"), "max_depth", "n_trees"
    )
    with cached(complete_df) as cached_df:
        trials_df = cross_validate(
            cached_df, REPAIRED_YEARS, year_columns, "record_id", shapes
        )
        trials_df = trials_df.withColumn(
            "is_best", F.row_number().over(rank_window) == 1
        )
        best_params = {
            row.column_name: ForestParams(row.n_trees, row.max_depth)
            for row in trials_df.filter("is_best").collect()
        }
        training_set = TrainingSet(cached_df, year_columns)
        best_forests = map_by_key(
            spark, lambda name: training_set.fit(name, best_params[name]), best_params
        )
    destination = output_folder(spark, output_dir, "forest-tuning")
    save_forests(best_forests, Location(spark, destination) / TUNED_FORESTS)
    return column_name_to_year(trials_df, EXPENDITURE_YEARS)


def save_forests(forests: Mapping[str, Forest], model_dir: Location) -> None:
    """Save the forests to ``model_dir`` as a single new version."""
    with new_version(model_dir) as version:
        map_concurrently(
            model_dir.spark, lambda name: forests[name].save(version / name), forests
        )


def load_forests(model_dir: Location) -> dict[str, Forest]:
    """Load the latest version of the forests in ``model_dir``, keyed by target column."""
    version = latest_version(model_dir)
    return map_by_key(
        model_dir.spark, lambda name: Forest.load(version / name), version.names()
    )
