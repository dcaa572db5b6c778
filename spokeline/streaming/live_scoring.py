"""Streaming job that scores incoming trips, stores predictions and maintains monitoring views."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from spokeline import schemas
from spokeline.ml.duration import DurationModel
from spokeline.operators.features import add_live_features
from spokeline.operators.frames import WriteMetrics
from spokeline.operators.predictions import (
    rank_busiest_stations,
    get_latest_windows,
    station_totals,
    window_metrics,
)
from spokeline.parallel import run_concurrently
from spokeline.sources.files import FileSystem
from spokeline.sources.parquet_table import ParquetTable, by_arrival_day
from spokeline.sources.table import Table
from spokeline.streaming.control import StreamingJob
from spokeline.streaming.views import publish_in_memory, publish_view

log = logging.getLogger(__name__)

STATION_VIEW = "station_predictions"
METRICS_VIEW = "prediction_metrics"
VIEWS = {STATION_VIEW: station_totals, METRICS_VIEW: window_metrics}

CONSOLE_INTERVAL = "10 seconds"
_MAX_CONSOLE_ROWS = 2**31 - 1


def predictions_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the Parquet predictions table, partitioned by processing date.

    Batch-scored rows have no processing date. A directory that already contains unpartitioned
    files stays unpartitioned, because other tools would otherwise skip those files.
    """
    is_unpartitioned = any(
        not entry.is_folder for entry in FileSystem(spark).list(path)
    )
    partitioning = None if is_unpartitioned else by_arrival_day("processing_timestamp")
    return ParquetTable(spark, path, schemas.LIVE_PREDICTIONS, partitioning)


def score_trips(raw_trips: DataFrame, model: DurationModel) -> DataFrame:
    """Predict durations for raw trips with a ``processing_timestamp``, without cleaning them."""
    features = add_live_features(raw_trips).withColumnRenamed(
        "trip_duration_minutes", "ride_duration"
    )
    scored = model.predict(features).withColumn(
        "prediction_timestamp", current_timestamp()
    )
    return scored.selectExpr(*schemas.LIVE_PREDICTIONS.names)


def start_live_scoring(
    job: StreamingJob,
    trips: DataFrame,
    model: DurationModel,
    predictions: Table,
    views: Collection[str] = tuple(VIEWS),
    console_interval: str | None = None,
    views_in_memory: bool = False,
) -> None:
    """Score a stream of raw trips and write each result to ``predictions`` exactly once.

    A single query parses and scores the files and writes Parquet. The views, the console sink
    (enabled by ``console_interval``) and any database sink all stream from that output, so they
    are consistent and each reads only the columns it needs. The console sink collects every batch
    to the driver and prints all rows, so use it only for small streams.
    """
    if isinstance(predictions, ParquetTable):
        prediction_log = predictions.open()
    else:
        prediction_log = predictions_table(
            job.spark, f"{job.state_folder}/scored"
        ).open()

    def score_batch(batch_df: DataFrame, batch_id: str) -> None:
        if prediction_log.has_applied(batch_id):
            return
        input_metrics = WriteMetrics()
        scored_count = prediction_log.append(
            score_trips(input_metrics.watch(batch_df), model), batch_id
        )
        log.info(
            "Scored %d trips and skipped %d for null features",
            scored_count,
            input_metrics.rows - scored_count,
        )

    timestamped_trips = trips.withColumn("processing_timestamp", current_timestamp())
    job.for_each_batch("scoring", timestamped_trips, score_batch)

    # Exclude rows written by batch scoring, which have no processing timestamp.
    live_predictions = prediction_log.stream().dropna(subset="processing_timestamp")
    if prediction_log is not predictions:
        job.for_each_batch("database", live_predictions, predictions.open().append)
    publish = publish_in_memory if views_in_memory else publish_view
    run_concurrently(
        job.spark,
        *(partial(publish, job, name, VIEWS[name](live_predictions)) for name in views),
    )
    if console_interval:
        writer = live_predictions.writeStream.format("console").options(
            truncate=False, numRows=_MAX_CONSOLE_ROWS
        )
        job.start("console", writer, console_interval)


def top_stations(spark: SparkSession, top_n: int = 10) -> DataFrame:
    """Return the busiest start stations in the station view, as of its latest batch."""
    return rank_busiest_stations(spark.table(STATION_VIEW), top_n)


def recent_metrics(spark: SparkSession, num_windows: int = 5) -> DataFrame:
    """Return the most recent accuracy windows in the metrics view, as of its latest batch."""
    return get_latest_windows(spark.table(METRICS_VIEW), num_windows)
