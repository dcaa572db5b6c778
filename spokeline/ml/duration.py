"""Training of trip duration models.

All labelled rides are used. A random forest minimises squared error, so a few outliers from bikes
that were never docked would dominate the fit; long rides are therefore downweighted.
"""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, pmod, xxhash64

from spokeline.operators.features import has_features, filter_labelled_rides
from spokeline.operators.frames import WriteMetrics, explode_range
from spokeline.schemas import FEATURES
from spokeline.scratch import materialize

SEED = 42
HOLDOUT_ONE_IN = 5

# Longer rides are downweighted: twice this duration gets a quarter of the weight.
FULL_WEIGHT_MINUTES = 60


class EmptyTrainingSetError(ValueError):
    """Raised when there are no rides to train on."""


class DurationModel(Protocol):
    """Interface for models that predict ride duration in minutes from the four features."""

    def predict(
        self, rides: DataFrame, output_col: str = "predicted_duration"
    ) -> DataFrame:
        """Return rides that have all four features, with predicted minutes in ``output_col``."""


class ForestSize(NamedTuple):
    """Random forest hyperparameters: maximum tree depth and number of trees."""

    max_depth: int = 6
    num_trees: int = 20


class ScaledForest:
    """A fitted scaler and random forest, saved and applied as a single pipeline."""

    def __init__(self, pipeline: PipelineModel) -> None:
        self.pipeline = pipeline

    def predict(
        self, rides: DataFrame, output_col: str = "predicted_duration"
    ) -> DataFrame:
        """Return rides that have all four features, with predicted minutes in ``output_col``."""
        scored_df = self.pipeline.transform(rides.filter(has_features()))
        return scored_df.select(*rides.columns, col("prediction").alias(output_col))


def ride_fold(num_folds: int) -> Column:
    """Assign a deterministic fold by hashing ``ride_id``, so duplicates share a fold."""
    return pmod(xxhash64("ride_id"), lit(num_folds))


def is_held_out() -> Column:
    """Return whether a ride belongs to the holdout set."""
    return ride_fold(HOLDOUT_ONE_IN) == 0


def feature_assembler() -> VectorAssembler:
    """Build the stage that assembles the four features into the ``features`` vector column."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def fit_scaling(rides: DataFrame) -> PipelineModel:
    """Fit a scaler that divides each feature by its sample standard deviation, without centring."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features")
    features_df = rides.filter(has_features()).select(*FEATURES)
    return Pipeline(stages=[feature_assembler(), scaler]).fit(features_df)


def with_scaled_features(rides: DataFrame, scaler: PipelineModel) -> DataFrame:
    """Return rides that have all four features, adding a ``scaled_`` column per feature."""
    values = vector_to_array(col("scaled_features"))
    return scaler.transform(rides.filter(has_features())).select(
        *rides.columns,
        *(values[i].alias(f"scaled_{name}") for i, name in enumerate(FEATURES)),
    )


def training_examples(
    rides: DataFrame, *extra_cols: str, full_weight_minutes: float = FULL_WEIGHT_MINUTES
) -> DataFrame:
    """Materialize each labelled ride's features, duration, ``weight`` and ``extra_cols``.

    Bootstrap sampling depends on row position, so rows are arranged by value to make the model
    independent of input order. Large groups of identical rows are spread over tasks to avoid skew.
    """
    counts = (
        filter_labelled_rides(rides)
        .groupBy(*FEATURES, "ride_duration", *extra_cols)
        .count()
    )
    exploded = explode_range(counts, lit(1), col("count"), "copy", spread=True)
    weight = least(full_weight_minutes / col("ride_duration"), lit(1.0)) ** 2
    weighted = exploded.drop("count", "copy").withColumn("weight", weight)
    metrics = WriteMetrics()
    examples = materialize(metrics.watch(weighted), "examples")
    if not metrics.rows:
        raise EmptyTrainingSetError(
            "There is no ride with all features and a positive duration."
        )
    return examples


def fit_trees(
    examples: DataFrame, vector: str, size: ForestSize
) -> RandomForestRegressionModel:
    """Fit a random forest on :func:`training_examples`, using ``vector`` as the features column."""
    regressor = RandomForestRegressor(
        featuresCol=vector,
        labelCol="ride_duration",
        weightCol="weight",
        maxDepth=size.max_depth,
        numTrees=size.num_trees,
        # Distance is the dominant predictor, so it must be a candidate at every split.
        featureSubsetStrategy="all",
        minInstancesPerNode=10,
        seed=SEED,
    )
    return regressor.fit(examples)


def fit_forest(
    rides: DataFrame,
    size: ForestSize = ForestSize(),
    full_weight_minutes: float = FULL_WEIGHT_MINUTES,
) -> ScaledForest:
    """Fit the scaler and a random forest on all labelled rides."""
    examples = training_examples(rides, full_weight_minutes=full_weight_minutes)
    scaler = fit_scaling(examples)
    forest = fit_trees(scaler.transform(examples), "scaled_features", size)
    return ScaledForest(PipelineModel([*scaler.stages, forest]))


def load_forest_with_scaling(rides: DataFrame, path: str) -> ScaledForest:
    """Load a standalone Spark ML random forest and combine it with a scaler fitted on ``rides``.

    ``rides`` should be the original training data, since the split thresholds assume its scaling.
    """
    forest = RandomForestRegressionModel.read().session(rides.sparkSession).load(path)
    stages = [*fit_scaling(rides).stages, forest.setPredictionCol("prediction")]
    return ScaledForest(PipelineModel(stages))
