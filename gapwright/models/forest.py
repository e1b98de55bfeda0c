"""MLlib random forest regressors that predict one column from the others."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from itertools import chain, product

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import all_finite, any_of
from gapwright.functions.splits import DEFAULT_SEED, assign_fold
from gapwright.models.metrics import rmse
from gapwright.operators.describe import describe_numbers
from gapwright.operators.distribution import Distribution
from gapwright.operators.fill import fill_missing
from gapwright.operators.reshape import unpivot_finite_values
from gapwright.session import cached, map_by_key, map_concurrently
from gapwright.storage.location import Location
from gapwright.storage.workspace import materialize, create_literal_df


@dataclass(frozen=True, order=True)
class ForestParams:
    """Random forest hyperparameters."""

    n_trees: int = 20
    max_depth: int = 5


DEFAULT_FOREST_PARAMS = ForestParams()


@dataclass(frozen=True)
class Forest:
    """A fitted random forest, with the count, mean and range of its training labels.

    If there were no training rows, ``model`` is None and all predictions are null.
    """

    target: str
    features: list[str]
    n_train: int
    mean: float | None
    low: float | None
    high: float | None
    model: RandomForestRegressionModel | None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Spark evaluates it only where it is used."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        # Clamp to the training range, which rounding in the tree average can slightly exceed.
        clamped = F.least(F.greatest("_predicted", F.lit(self.low)), F.lit(self.high))
        scored_df = self.model.transform(_assemble_features(df, self.features))
        return scored_df.select(*df.columns, clamped.alias(output_col))

    def can_repair(self) -> Column:
        """Return true for rows whose target is null or NaN and whose features are all finite."""
        is_missing = F.isnull(self.target) | F.isnan(self.target)
        return is_missing & all_finite(self.features) & F.lit(self.model is not None)

    def importances(self) -> dict[str, float]:
        """Return each feature's importance: its share of the splits' total variance reduction."""
        scores = self.model.featureImportances.toArray() if self.model else []
        return dict(zip(self.features, map(float, scores)))

    def save(self, model_dir: Location) -> None:
        """Save to a new directory. The metadata file is written last as a completion marker."""
        if self.model is not None:
            self.model.save((model_dir / "trees").path)
        metadata = {field.name: getattr(self, field.name) for field in fields(self)}
        (model_dir / "card.json").write_json(
            {**metadata, "model": self.model is not None}
        )

    @classmethod
    def load(cls, model_dir: Location) -> "Forest":
        """Load a saved forest."""
        metadata = (model_dir / "card.json").read_json()
        model = (
            RandomForestRegressionModel.load((model_dir / "trees").path)
            if metadata["model"]
            else None
        )
        return cls(**{**metadata, "model": model})


class TrainingSet:
    """Training rows whose ``columns`` are all finite, with summary statistics shared across fits.

    Each fit scans the rows several times, so cache them first when fitting more than one forest.
    """

    def __init__(self, rows: DataFrame, columns: Iterable[str]):
        self._rows = rows.select(*columns)
        stats = describe_numbers(self._rows, self._rows.columns).collect()
        self._described = {row.column_name: row for row in stats}

    def fit(self, target: str, params: ForestParams = DEFAULT_FOREST_PARAMS) -> Forest:
        """Fit a forest that predicts ``target`` from the other columns."""
        features = [column for column in self._rows.columns if column != target]
        estimator = RandomForestRegressor(
            featuresCol="_features",
            labelCol=target,
            predictionCol="_predicted",
            numTrees=params.n_trees,
            maxDepth=params.max_depth,
            seed=DEFAULT_SEED,
        )
        stats = self._described[target]
        model = (
            estimator.fit(_assemble_features(self._rows, features))
            if stats.n_values
            else None
        )
        return Forest(
            target,
            features,
            stats.n_values,
            stats.mean,
            stats.min_value,
            stats.max_value,
            model,
        )

    def fit_each(self, targets: Iterable[str]) -> dict[str, Forest]:
        """Fit one forest per target, concurrently."""
        return map_by_key(self._rows.sparkSession, self.fit, targets)


def fit_forests(
    df: DataFrame, targets: Iterable[str], columns: Sequence[str]
) -> dict[str, Forest]:
    """Fit a forest per target on the other ``columns``, using rows where all columns are finite."""
    with cached(df.filter(all_finite(columns)).select(*columns)) as complete_df:
        return TrainingSet(complete_df, columns).fit_each(targets)


def predict_single_missing(df: DataFrame, forests: Mapping[str, Forest]) -> DataFrame:
    """Return the imputable rows with the missing value's column_name, prediction and n_train."""
    missing_col = F.coalesce(
        *(F.when(forest.can_repair(), name) for name, forest in forests.items())
    )
    imputable_df = df.filter(_can_repair(forests)).withColumn(
        "column_name", missing_col
    )
    for name, forest in forests.items():
        imputable_df = forest.predict(imputable_df, f"_predicted_{name}")

    def select_by_target(values: Mapping[str, Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("column_name") == name, values[name]) for name in forests)
        )

    prediction = select_by_target(
        {name: F.col(f"_predicted_{name}") for name in forests}
    )
    n_train = select_by_target(
        {name: F.lit(forest.n_train) for name, forest in forests.items()}
    )
    return imputable_df.select(
        *df.columns,
        "column_name",
        prediction.alias("prediction"),
        n_train.cast("bigint").alias("n_train"),
    )


def fill_single_missing(
    df: DataFrame, forests: Mapping[str, Forest], where: Column | None = None
) -> DataFrame:
    """Impute the missing values that ``forests`` can predict, optionally limited by ``where``.

    Adds n_filled and the column_name of each row's imputed value. Imputable rows are split off,
    scored once and unioned back, avoiding a join that could duplicate or mismatch predictions.
    """
    should_impute = _can_repair(forests) & (
        F.lit(True) if where is None else where.eqNullSafe(True)
    )
    scored_df = materialize(predict_single_missing(df.filter(should_impute), forests))
    imputed = fill_missing(scored_df, dict.fromkeys(forests, F.col("prediction")))
    unchanged = fill_missing(df.filter(~should_impute), {})
    return imputed.drop("prediction", "n_train").unionByName(
        unchanged, allowMissingColumns=True
    )


def fill_with_forests(
    df: DataFrame, targets: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Impute each target where it is the only missing value among ``columns``, and add n_filled."""
    return fill_single_missing(df, fit_forests(df, targets, columns)).drop(
        "column_name"
    )


def compute_error_margins(
    test_df: DataFrame, forests: Mapping[str, Forest], coverage: float
) -> DataFrame:
    """Compute the ``margin`` covering a ``coverage`` fraction of errors, per target (column_name).

    Absolute errors are measured on the n_test complete rows of ``test_df``, which must be held out
    from training. The margin is the error at rank ``ceil(coverage * (n_test + 1))``, or null if
    there are too few rows.
    """
    for name, forest in forests.items():
        test_df = forest.predict(test_df, f"_predicted_{name}")
    errors = {
        name: F.abs(F.col(f"_predicted_{name}") - F.col(name)) for name in forests
    }
    error_dist = Distribution(
        unpivot_finite_values(test_df.withColumns(errors), errors),
        "value",
        ["column_name"],
    )
    rank = F.ceil(F.lit(coverage).cast("decimal(9,8)") * (F.col("n_total") + 1))
    margin = F.min(F.when(F.col("n_below") + F.col("n_rows") >= rank, F.col("value")))
    by_target = error_dist.cumulative().groupBy("column_name")
    return by_target.agg(F.max("n_total").alias("n_test"), margin.alias("margin"))


def cross_validate(
    rows: DataFrame,
    targets: Sequence[str],
    columns: Sequence[str],
    key: str,
    param_grid: Sequence[ForestParams],
    n_folds: int = 3,
) -> DataFrame:
    """Compute cv_rmse on n_test out-of-fold predictions per target (column_name) and parameter set.

    Folds are assigned by hashing ``key``, so every parameter set is evaluated on the same rows.
    Cache ``rows`` first.
    """
    spark = rows.sparkSession
    fold = assign_fold(key, n_folds)
    train_dfs = [rows.filter(fold != i) for i in range(n_folds)]
    training_sets = map_concurrently(
        spark, lambda df: TrainingSet(df, columns), train_dfs
    )

    def fit(trial: tuple[str, int, ForestParams]) -> Forest:
        target, test_fold, params = trial
        return training_sets[test_fold].fit(target, params)

    forests = map_by_key(spark, fit, product(targets, range(n_folds), param_grid))

    def evaluate_fold(target_and_fold: tuple[str, int]) -> list[tuple]:
        target, test_fold = target_and_fold
        scored_df = rows.filter(fold == test_fold)
        metric_exprs = []
        for i, params in enumerate(param_grid):
            scored_df = forests[target, test_fold, params].predict(
                scored_df, f"_estimate{i}"
            )
            prediction = F.col(f"_estimate{i}")
            metric_exprs.append(
                F.struct(F.count(prediction), rmse(prediction, F.col(target)))
            )
        results = zip(param_grid, scored_df.agg(*metric_exprs).first())
        return [
            (target, params.n_trees, params.max_depth, *metrics)
            for params, metrics in results
        ]

    trials = chain(
        *map_concurrently(spark, evaluate_fold, product(targets, range(n_folds)))
    )
    schema = (
        "column_name string, n_trees int, max_depth int, n_test bigint, rmse double"
    )
    pooled_rmse = F.sqrt(F.sum(F.pow("rmse", 2) * F.col("n_test")) / F.sum("n_test"))
    return (
        create_literal_df(spark, trials, schema)
        .filter(F.col("n_test") > 0)
        .groupBy("column_name", "n_trees", "max_depth")
        .agg(F.sum("n_test").alias("n_test"), pooled_rmse.alias("cv_rmse"))
    )


def _can_repair(forests: Mapping[str, Forest]) -> Column:
    return any_of(forest.can_repair() for forest in forests.values())


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    # Keep rows with missing features; the caller decides which predictions to use.
    assembler = VectorAssembler(
        inputCols=features, outputCol="_features", handleInvalid="keep"
    )
    return assembler.transform(df)
