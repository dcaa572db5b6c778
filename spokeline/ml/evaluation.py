"""Duration model evaluation: cross-validation and feature importance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from spokeline.functions.measures import (
    accuracy,
    mean_absolute_error,
    prediction_error,
    row_count,
)
from spokeline.ml.duration import (
    DurationModel,
    ForestSize,
    feature_assembler,
    fit_trees,
    ride_fold,
    training_examples,
)
from spokeline.operators.features import filter_labelled_rides
from spokeline.parallel import run_concurrently
from spokeline.schemas import FEATURES

CANDIDATE_SIZES = tuple(ForestSize(*size) for size in product((5, 8), (10, 20)))


def cross_validate(
    rides: DataFrame, sizes: Sequence[ForestSize] = CANDIDATE_SIZES, folds: int = 3
) -> DataFrame:
    """Run k-fold cross-validation and return the out-of-fold error for each forest size.

    All sizes and folds are scored in a single pass over the rides.
    """
    spark = rides.sparkSession
    assembler = feature_assembler()
    rides = rides.select(*FEATURES, "ride_duration", ride_fold(folds).alias("fold"))
    examples = assembler.transform(training_examples(rides, "fold"))

    def fit_fold_models(fold: int) -> list[RandomForestRegressionModel]:
        train_df = examples.filter(col("fold") != fold)
        fit_tasks = (partial(fit_trees, train_df, "features", size) for size in sizes)
        return run_concurrently(spark, *fit_tasks)

    forests = run_concurrently(
        spark, *(partial(fit_fold_models, fold) for fold in range(folds))
    )
    scored_df = assembler.transform(rides)
    candidates = []
    for size_idx, size in enumerate(sizes):
        output_cols = [f"size_{size_idx}_fold_{fold}" for fold in range(folds)]
        for fold, column in enumerate(output_cols):
            scored_df = (
                forests[fold][size_idx].setPredictionCol(column).transform(scored_df)
            )
        # Catalyst inlines each forest into its CASE branch, so only one is evaluated per ride.
        branches = " ".join(
            f"WHEN {fold} THEN {column}" for fold, column in enumerate(output_cols)
        )
        scored_df = scored_df.withColumn(
            f"size_{size_idx}", expr(f"CASE fold {branches} END")
        )
        candidates.append(
            f"struct({size.max_depth} AS max_depth, {size.num_trees} AS num_trees,"
            f" size_{size_idx} AS predicted_duration)"
        )

    error = prediction_error()
    rank_window = Window.orderBy("mean_absolute_error", "max_depth", "num_trees")
    return (
        scored_df.selectExpr("ride_duration", f"inline(array({', '.join(candidates)}))")
        .groupBy("max_depth", "num_trees")
        .agg(row_count("validated_rows"), mean_absolute_error(error), accuracy(error))
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def feature_importance(rides: DataFrame, model: DurationModel) -> DataFrame:
    """Measure the increase in mean absolute error when each feature is replaced by its mean."""
    examples = filter_labelled_rides(rides)
    means = examples.agg(*(avg(name).alias(name) for name in FEATURES)).first()

    def ablate_feature(feature: str) -> Column:
        values = (
            lit(means[name]) if name == feature else col(name) for name in FEATURES
        )
        fields = (
            value.cast("double").alias(name) for name, value in zip(FEATURES, values)
        )
        return struct(lit(feature).alias("feature"), *fields)

    # Score each ride unchanged and with each feature ablated, all in a single pass.
    variants = array(*map(ablate_feature, ("none", *FEATURES)))
    base_mae = expr("max(IF(feature = 'none', withheld_mae, NULL)) OVER ()")
    return (
        model.predict(examples.select("ride_duration", inline(variants)))
        .groupBy("feature")
        .agg(row_count("rides"), avg(F.abs(prediction_error())).alias("withheld_mae"))
        .select("feature", "rides", base_mae.alias("base_mae"), "withheld_mae")
        .filter("feature != 'none'")
        .withColumn("error_ratio", try_divide("withheld_mae", "base_mae"))
    )
