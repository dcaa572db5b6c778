"""Commands for model training and batch inference."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from spokeline import schemas
from spokeline.cli.arguments import (
    open_predictions_table,
    open_quarantine,
    open_table,
    open_warehouse,
)
from spokeline.jobs import forecasting, maintenance, scoring, training
from spokeline.ml.duration import load_forest_with_scaling
from spokeline.ml.model_store import ModelStore, load_model
from spokeline.operators.features import build_feature_table
from spokeline.sources.dataset import with_finite_numbers
from spokeline.sources.landing import CsvLandingZone
from spokeline.sources.parquet_table import ParquetTable, publish
from spokeline.sources.warehouse import started_between


def build_features(spark: SparkSession, warehouse: str, features: str) -> None:
    """Build and publish the feature table from the warehouse trips."""
    publish(build_feature_table(open_warehouse(spark, warehouse).read()), features)


def train(
    spark: SparkSession,
    landing: str,
    features: str,
    models: str,
    quarantine: str | None = None,
) -> None:
    """Build the feature table from source files, then train and promote a new duration model."""
    raw_trips = CsvLandingZone(
        spark, landing, open_quarantine(spark, quarantine, features)
    ).trips()
    training.process_and_train(raw_trips, features, ModelStore(spark, models))


def tune(spark: SparkSession, features: str, models: str) -> None:
    """Tune the forest's depth and tree count by cross-validation, and promote the best model."""
    training.tune(
        _read_ride_features(spark, features), ModelStore(spark, models)
    ).show()


def challenge(spark: SparkSession, features: str, model: str, models: str) -> None:
    """Train a challenger duration model and promote it only if it outperforms the given model."""
    training.challenge(
        _read_ride_features(spark, features), model, ModelStore(spark, models)
    )


def adopt(spark: SparkSession, forest: str, features: str, models: str) -> None:
    """Import and promote a random forest that was saved without its scaler.

    The scaler is fitted once, on the feature table that the forest was trained on.
    """
    store = ModelStore(spark, models)
    store.decide(
        store.save(
            load_forest_with_scaling(_read_ride_features(spark, features), forest)
        ),
        adopted_from=forest,
    )


def score(
    spark: SparkSession,
    features: str,
    model: str,
    predictions: str,
    only_new: bool = False,
) -> None:
    """Run hourly scoring: predict ride durations from the feature table and append the results."""
    duration_model = load_model(spark, model)
    table = open_predictions_table(spark, predictions)
    score_fn = scoring.score_new_rides if only_new else scoring.score_rides
    score_fn(_read_ride_features(spark, features), duration_model, table)


def forecast(
    spark: SparkSession,
    warehouse: str,
    stations: str,
    forecasts: str,
    models: str,
    current: str | None = None,
    today: date | None = None,
) -> None:
    """Forecast next week's daily departures for every registered station.

    Trips from today onward are excluded: today's data is incomplete and future trips are misdated.
    """
    new_forecasts = forecasting.forecast_next_week(
        started_between(
            open_warehouse(spark, warehouse), None, today or datetime.now(UTC).date()
        ),
        ParquetTable(spark, stations, schemas.BIKE_STATIONS).read(),
        forecasting.issued_forecasts_table(spark, forecasts),
        models,
        datetime.now(UTC),
    )
    if current:
        maintenance.publish_forecasts(
            maintenance.current_forecasts_table(spark, current), new_forecasts
        )


def _read_ride_features(spark: SparkSession, features: str) -> DataFrame:
    table = open_table(
        spark, features, schemas.PROCESSED_RIDES, schemas.CALENDAR_FEATURES
    )
    return with_finite_numbers(table.read())
