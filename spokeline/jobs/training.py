"""Training jobs for duration models.

Given no usable rides, a job logs a warning, returns no rows and leaves the current model in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, lit

from spokeline.functions.measures import (
    accuracy,
    mean_absolute_error,
    prediction_error,
    row_count,
)
from spokeline.ml.duration import (
    ForestSize,
    EmptyTrainingSetError,
    fit_forest,
    fit_scaling,
    is_held_out,
    with_scaled_features,
)
from spokeline.ml.evaluation import cross_validate
from spokeline.ml.model_store import ModelStore, load_model, resolve_model
from spokeline.operators.cleaning import clean_trips
from spokeline.operators.duplicates import preferred_version_per_ride
from spokeline.operators.features import (
    build_feature_table,
    has_features,
    filter_labelled_rides,
)
from spokeline.operators.frames import create_empty_df
from spokeline.schemas import BIGINT, BOOLEAN, DOUBLE, FEATURES, INT, TEXT, build_schema
from spokeline.scratch import materialize
from spokeline.sources.parquet_table import publish

log = logging.getLogger(__name__)

_NO_RIDES_MESSAGE = "There are no rides to learn from; the current model stays"
_SCORES_SCHEMA = build_schema(
    max_depth=INT,
    num_trees=INT,
    validated_rows=BIGINT,
    mean_absolute_error=DOUBLE,
    accuracy_within_5_mins=DOUBLE,
    is_best=BOOLEAN,
)
_COMPARISON_SCHEMA = build_schema(
    ride_id=TEXT,
    ride_duration=DOUBLE,
    is_test=BOOLEAN,
    stored_prediction=DOUBLE,
    new_prediction=DOUBLE,
    promoted=BOOLEAN,
)


def standardize_features(rides: DataFrame, scaler_path: str) -> DataFrame:
    """Fit the scaler, save it to a new path, and return the rides with their scaled features."""
    rides = rides.select("ride_id", *FEATURES)
    valid_count, skipped_count = rides.agg(
        count_if(has_features()), count_if(~has_features())
    ).first()
    log.info(
        "Scaling %d rides and skipping %d for null features", valid_count, skipped_count
    )
    if not valid_count:
        return rides.limit(0).withColumns(
            {f"scaled_{name}": lit(0.0) for name in FEATURES}
        )
    scaler = fit_scaling(rides)
    scaler.save(scaler_path)
    return with_scaled_features(rides, scaler)


def train(rides: DataFrame, store: ModelStore) -> str:
    """Fit and promote a model, and return its path. ``rides`` must not be empty."""
    path = store.save(fit_forest(rides))
    store.decide(path)
    return path


def process_and_train(
    raw_df: DataFrame, features_path: str, store: ModelStore
) -> DataFrame:
    """Build the feature table, train a model, evaluate it on the holdout set and promote it.

    Returns every ride with complete features, scored by the model reloaded from storage.
    """
    features = publish(
        build_feature_table(preferred_version_per_ride(clean_trips(raw_df))),
        features_path,
    )
    rides = features.select(
        "ride_id", *FEATURES, "ride_duration", is_held_out().alias("is_test")
    )
    try:
        path = store.save(fit_forest(rides.filter("NOT is_test")))
    except EmptyTrainingSetError:
        log.warning(_NO_RIDES_MESSAGE)
        return create_empty_df(
            store.spark, build_schema(rides.schema, predicted_duration=DOUBLE)
        )
    scored_df = load_model(store.spark, path).predict(rides)

    error = prediction_error()
    metric_exprs = (
        row_count("test_rides"),
        mean_absolute_error(error),
        accuracy(error),
    )
    holdout_metrics = scored_df.filter("is_test").agg(*metric_exprs).first().asDict()
    store.decide(path, **holdout_metrics)
    log.info("Trained %s: %s", path, holdout_metrics)
    return scored_df


def tune(rides: DataFrame, store: ModelStore) -> DataFrame:
    """Cross-validate the candidate forest sizes, then refit the best on all rides and promote it."""
    examples = filter_labelled_rides(rides).dropna(subset="ride_id")
    if _has_no_rides(examples):
        return create_empty_df(store.spark, _SCORES_SCHEMA)
    scores = materialize(cross_validate(examples), "cross-validation")
    best = scores.filter("is_best").drop("is_best").first()
    model = fit_forest(examples, ForestSize(best.max_depth, best.num_trees))
    store.decide(store.save(model), **best.asDict())
    return scores


def challenge(rides: DataFrame, champion_path: str, store: ModelStore) -> DataFrame:
    """Train a challenger and promote it only if it beats the stored champion on holdout MAE.

    Both models are retained. Returns each labelled ride with both predictions and ``promoted``.
    """
    champion_path = resolve_model(store.spark, champion_path)
    champion = load_model(store.spark, champion_path)
    examples = (
        filter_labelled_rides(rides)
        .dropna(subset="ride_id")
        .withColumn("is_test", is_held_out())
    )
    if _has_no_rides(examples):
        return create_empty_df(store.spark, _COMPARISON_SCHEMA)
    challenger = fit_forest(examples.filter("NOT is_test"))
    challenger_path = store.save(challenger)

    output_columns = ("stored_prediction", "new_prediction")
    scored_df = challenger.predict(
        champion.predict(examples, output_columns[0]), output_columns[1]
    )
    mae_exprs = (avg(F.abs(prediction_error(column))) for column in output_columns)
    champion_mae, challenger_mae = scored_df.filter("is_test").agg(*mae_exprs).first()
    promoted = challenger_mae is not None and challenger_mae < champion_mae
    store.decide(
        challenger_path if promoted else champion_path,
        stored={"path": champion_path, "mean_absolute_error": champion_mae},
        challenger={"path": challenger_path, "mean_absolute_error": challenger_mae},
    )
    log.info(
        "Stored error %s, new error %s, promoted: %s",
        champion_mae,
        challenger_mae,
        promoted,
    )
    return scored_df.withColumn("promoted", lit(promoted)).select(
        *_COMPARISON_SCHEMA.names
    )


def _has_no_rides(rides: DataFrame) -> bool:
    if is_empty := filter_labelled_rides(rides).isEmpty():
        log.warning(_NO_RIDES_MESSAGE)
    return is_empty
