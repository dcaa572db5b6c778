"""Batch scoring of the feature table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnotnull

from spokeline import schemas
from spokeline.ml.duration import DurationModel
from spokeline.operators.features import has_features
from spokeline.operators.frames import WriteMetrics, ascending, keep_first_per_key
from spokeline.scratch import materialize
from spokeline.sources.table import Table

log = logging.getLogger(__name__)


class ScoringReport(NamedTuple):
    """Counts of predictions written and rows skipped for missing features."""

    scored: int
    skipped: int


def score_rides(
    rides: DataFrame, model: DurationModel, predictions: Table
) -> ScoringReport:
    """Append a prediction for every ride that has all four features."""
    metrics = WriteMetrics(skipped=count_if(~has_features()))
    scored_df = model.predict(metrics.watch(rides)).select(*schemas.PREDICTIONS.names)
    report = ScoringReport(predictions.open().append(scored_df), metrics["skipped"])
    log.info("Scored %d rides and skipped %d for null features", *report)
    return report


def score_new_rides(
    rides: DataFrame, model: DurationModel, predictions: Table
) -> DataFrame:
    """Append one prediction per unscored ride and return the new predictions."""
    scored_df = materialize(
        predict_unscored(rides, model, predictions.open().read()), "new-scores"
    )
    log.info("Scored %d new rides", predictions.append(scored_df))
    return scored_df


def predict_unscored(
    rides: DataFrame, model: DurationModel, logged_scores: DataFrame
) -> DataFrame:
    """Return one prediction per ride that has all features and no score in ``logged_scores``."""
    valid_scores = logged_scores.dropna(subset=["ride_id", "predicted_duration"])
    candidates = rides.filter(isnotnull("ride_id") & has_features())
    deduped_df = keep_first_per_key(
        candidates, ["ride_id"], ascending(*schemas.PROCESSED_RIDES.names[1:])
    )
    unscored_df = deduped_df.join(
        valid_scores.select("ride_id").distinct(), "ride_id", "left_anti"
    )
    return model.predict(unscored_df).select(*schemas.PREDICTIONS.names)
