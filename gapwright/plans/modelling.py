"""Model-based imputation and its evaluation on held-out data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwright.functions.missing import all_finite, all_of
from gapwright.functions.splits import is_held_out, is_held_out_md5, train_test_label
from gapwright.functions.text import printed_points
from gapwright.models.clustering import cluster_points
from gapwright.models.forest import (
    TrainingSet,
    compute_error_margins,
    fit_forests,
    predict_single_missing,
)
from gapwright.models.linear import (
    decompose_variance,
    with_feature_columns,
    fill_with_group_regressions,
    fit_per_target,
    leave_one_group_out,
)
from gapwright.models.matching import fill_with_matches
from gapwright.models.metrics import rmse
from gapwright.operators.reshape import (
    column_name_to_year,
    aggregate_per_column,
    union_with_label,
)
from gapwright.plans.rules import (
    REPAIRED_YEARS,
    filter_complete_expenditure,
    has_expenditure_key,
)
from gapwright.session import cached, map_by_key, run_concurrently
from gapwright.sources.catalog import (
    ATTAINMENT,
    AWARD_INDICATORS,
    AWARD_RANKINGS,
    EXPENDITURE,
    EXPENDITURE_YEARS,
    IMPACT_FEATURES,
    IMPACT_INDICATORS,
    IMPACT_RANKINGS,
    TEACHING_INDICATORS,
    TEACHING_RANKINGS,
    year_columns,
)
from gapwright.sources.datasets import load
from gapwright.storage.workspace import create_literal_df

# Per-country models use only the research indicators.
COUNTRY_FEATURES = ("publications", "influence", "citations")

# Minimum training rows needed to fit a separate model for a country or an edition.
MIN_GROUP_ROWS = 30

# Target coverage of the prediction intervals.
INTERVAL_COVERAGE = 0.9

# Most attainment series are reported every fifth year.
SHAPE_YEARS = year_columns(range(1985, 2011, 5))
SHAPE_CLUSTERS = 4

# Imputation methods in order of increasing complexity; ties go to the simplest.
METHODS = ("mean", "linear", "forest")


def impact_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each impact entry's features and mark it for training, prediction or neither."""
    df = with_feature_columns(
        load(spark, data_dir, IMPACT_RANKINGS), "broad_impact", IMPACT_FEATURES
    )
    return df.select("record_id", "features", "target", "row_use")


def linear_repair_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute broad_impact with per-country regressions, or a global one where data is scarce."""
    entries = load(spark, data_dir, IMPACT_RANKINGS)
    filled = fill_with_group_regressions(
        entries, "broad_impact", COUNTRY_FEATURES, by="country", min_rows=MIN_GROUP_ROWS
    )
    return filled.select("record_id", "country", "broad_impact", "filled_from")


def impact_matched_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute broad_impact with an observed rank, chosen by predictive mean matching."""
    entries = load(spark, data_dir, IMPACT_RANKINGS)
    filled = fill_with_matches(entries, "broad_impact", IMPACT_FEATURES)
    return filled.select("record_id", "institution", "year", "broad_impact", "n_filled")


def award_total_score_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the unpublished award totals of lower-ranked schools from their indicator scores.

    The weights may change over the years, so each edition with enough totals gets its own model.
    """
    entries = load(spark, data_dir, AWARD_RANKINGS)
    filled = fill_with_group_regressions(
        entries, "total_score", AWARD_INDICATORS, by="year", min_rows=MIN_GROUP_ROWS
    )
    return filled.select(
        "record_id", "university_name", "year", "total_score", "filled_from"
    )


def linear_validation_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate linear imputation with leave-one-edition-out cross-validation."""
    entries = load(spark, data_dir, IMPACT_RANKINGS)
    return leave_one_group_out(entries, "broad_impact", IMPACT_FEATURES, by="year")


def ranking_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ranking's indicator weights by regressing its total score on the indicators.

    variance_share is each indicator's share of the variance; r2 shows how linear the formula is.
    """
    parsed_scores = {name: printed_points(name) for name in ("international", "income")}
    teaching = load(spark, data_dir, TEACHING_RANKINGS).withColumns(parsed_scores)
    model_specs = {
        "award": (
            load(spark, data_dir, AWARD_RANKINGS),
            "total_score",
            AWARD_INDICATORS,
        ),
        "impact": (load(spark, data_dir, IMPACT_RANKINGS), "score", IMPACT_INDICATORS),
        "teaching": (teaching, "total_score", TEACHING_INDICATORS),
    }
    fits = map_by_key(
        spark, lambda ranking: decompose_variance(*model_specs[ranking]), model_specs
    )
    return union_with_label(fits, "ranking").withColumnRenamed("feature", "indicator")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the complete expenditure rows to a deterministic 80/20 train/test split."""
    complete = filter_complete_expenditure(load(spark, data_dir, EXPENDITURE))
    subset = train_test_label(is_held_out("record_id"))
    return complete.select("record_id", "country", subset.alias("subset"))


def forest_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the 1995 forest on 80% of the complete expenditure rows and test it on the rest.

    Every row includes the test RMSE of the forest and of a baseline predicting the training mean.
    """
    complete = filter_complete_expenditure(load(spark, data_dir, EXPENDITURE))
    is_test = is_held_out("record_id")
    actual = F.col("y1995")
    forest = TrainingSet(complete.filter(~is_test), EXPENDITURE_YEARS).fit("y1995")
    scored = forest.predict(complete, "prediction")
    rmse_exprs = rmse(F.col("prediction"), actual), rmse(F.lit(forest.mean), actual)
    test_rmse, baseline_rmse = scored.filter(is_test).agg(*rmse_exprs).first()
    return scored.select(
        "record_id",
        train_test_label(is_test).alias("subset"),
        actual.alias("actual"),
        "prediction",
        F.lit(test_rmse).cast("double").alias("test_rmse"),
        F.lit(baseline_rmse).cast("double").alias("baseline_rmse"),
    )


def forest_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each forest-imputed expenditure value.

    Uses split conformal prediction: the forests train on 80% of the complete rows, and residuals on
    the other n_test rows set the interval width. The bounds are null if n_test is below nine.
    Spending cannot be negative, so the lower bound is clipped at zero.
    """
    keyed = load(spark, data_dir, EXPENDITURE).filter(has_expenditure_key())
    complete = filter_complete_expenditure(keyed)
    is_test = is_held_out("record_id")
    forests = fit_forests(
        complete.filter(~is_test), REPAIRED_YEARS, list(EXPENDITURE_YEARS)
    )
    margins = compute_error_margins(
        complete.filter(is_test), forests, INTERVAL_COVERAGE
    )
    # There is one margin per year, so the broadcast is bounded.
    predicted = predict_single_missing(keyed, forests).join(
        F.broadcast(margins), "column_name", "left"
    )
    prediction = F.col("prediction")
    margin = F.col("margin")
    return column_name_to_year(predicted, EXPENDITURE_YEARS).select(
        "record_id",
        "year",
        "prediction",
        F.when(prediction < margin, 0.0)
        .otherwise(prediction - margin)
        .alias("lower_bound"),
        (prediction + margin).alias("upper_bound"),
        F.zeroifnull("n_test").alias("n_test"),
    )


def imputer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean, linear and forest imputation on held-out rows, per imputed expenditure year."""
    years = list(EXPENDITURE_YEARS)
    complete = filter_complete_expenditure(load(spark, data_dir, EXPENDITURE))
    is_test = is_held_out_md5("record_id")
    with cached(complete.filter(~is_test).select(*years)) as training:
        linear_models, forests = run_concurrently(
            spark,
            lambda: fit_per_target(training, REPAIRED_YEARS, years),
            lambda: TrainingSet(training, years).fit_each(REPAIRED_YEARS),
        )
    scored = complete.filter(is_test)
    for year, forest in forests.items():
        scored = forest.predict(scored, f"forest_{year}")

    def build_metrics(year: str) -> dict[str, Column]:
        predictions = (
            F.lit(forests[year].mean),
            linear_models[year].formula(),
            F.col(f"forest_{year}"),
        )
        return {
            "n_train": F.lit(forests[year].n_train).cast("bigint"),
            "n_test": F.count("*"),
            **{
                f"{name}_rmse": rmse(pred, F.col(year))
                for name, pred in zip(METHODS, predictions)
            },
        }

    min_rmse = F.least(*(f"{name}_rmse" for name in METHODS))
    best_method = F.coalesce(
        *(F.when(F.col(f"{name}_rmse") == min_rmse, name) for name in METHODS)
    )
    metrics = column_name_to_year(
        aggregate_per_column(scored, REPAIRED_YEARS, build_metrics), EXPENDITURE_YEARS
    )
    return metrics.filter(F.least("n_train", "n_test") > 0).withColumn(
        "best_method", best_method
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the other years in each expenditure year's forest.

    A year's importances sum to 1, unless its forest has no splits.
    """
    years = list(EXPENDITURE_YEARS)
    forests = fit_forests(
        filter_complete_expenditure(load(spark, data_dir, EXPENDITURE)), years, years
    )
    importances = (
        (
            EXPENDITURE_YEARS[target],
            EXPENDITURE_YEARS[feature],
            importance,
            forest.n_train,
        )
        for target, forest in forests.items()
        for feature, importance in forest.importances().items()
    )
    schema = "year int, feature_year int, importance double, n_train bigint"
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("importance")))
    return create_literal_df(spark, importances, schema).withColumn(
        "importance_rank", rank
    )


def attainment_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster attainment series by the shape of their growth from 1985 to 2010.

    A shape is the six five-yearly values divided by their mean, which makes it scale-invariant.
    """
    is_valid = all_finite(SHAPE_YEARS) & all_of(F.col(year) > 0 for year in SHAPE_YEARS)
    series_mean = sum(map(F.col, SHAPE_YEARS)) / len(SHAPE_YEARS)
    shape = F.array(*(F.col(year) / series_mean for year in SHAPE_YEARS)).alias("shape")
    shapes = (
        load(spark, data_dir, ATTAINMENT).filter(is_valid).select("record_id", shape)
    )
    return cluster_points(shapes, "shape", SHAPE_CLUSTERS)
