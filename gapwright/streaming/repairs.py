"""Streaming imputation of missing values in ranking entries.

Fill values and models are computed and saved before the first run. Later runs reuse them, so a
row's result does not depend on its arrival time. These streams are stateless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.models.linear import LinearModel, fit_linear
from gapwright.operators.fill import fill_missing, finite_mean
from gapwright.plans.rules import validate_award_entries
from gapwright.sources.catalog import AWARD_RANKINGS, IMPACT_FEATURES, IMPACT_RANKINGS
from gapwright.sources.datasets import load
from gapwright.storage.location import Location
from gapwright.streaming.runner import StreamRun, read_stream


def stream_award_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine incoming award entries without a name or points; impute ns with a saved mean."""
    run = StreamRun(spark, output_dir, "award_clean")
    fill_values_file = Location(spark, run.path("fill_values.json"))
    if not fill_values_file.exists():
        valid_snapshot_df, _ = validate_award_entries(
            load(spark, data_dir, AWARD_RANKINGS)
        )
        fill_values_file.write_json({"ns": finite_mean(valid_snapshot_df, "ns")})

    valid_df, quarantine_df = validate_award_entries(
        read_stream(spark, data_dir, AWARD_RANKINGS)
    )
    filled_df = fill_missing(
        valid_df, {"ns": F.lit(fill_values_file.read_json()["ns"])}
    )
    entries_df = filled_df.withColumn("ns_filled", F.col("n_filled") > 0).drop(
        "n_filled"
    )
    run.append(entries_df, "entries")
    run.append(quarantine_df, "quarantine")
    run.process()
    return run.stored("entries", like=entries_df).select(
        "record_id", "university_name", "year", "award", "ns", "ns_filled"
    )


def stream_linear_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict missing broad_impact values for incoming entries with a pretrained linear model."""
    run = StreamRun(spark, output_dir, "linear_repair")
    model_file = Location(spark, run.path("model.json"))
    if not model_file.exists():
        training_df = load(spark, data_dir, IMPACT_RANKINGS)
        fit_linear(training_df, "broad_impact", IMPACT_FEATURES).save(model_file)

    missing_df = read_stream(spark, data_dir, IMPACT_RANKINGS).filter(
        F.col("broad_impact").isNull()
    )
    prediction = LinearModel.load(model_file).predict().alias("prediction")
    predictions_df = missing_df.select("record_id", "institution", "year", prediction)
    run.append(predictions_df, "predictions")
    run.process()
    return run.stored("predictions", like=predictions_df)
