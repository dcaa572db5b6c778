"""Streaming commands that watch a landing zone. Each resumes from its checkpoints on restart."""

from __future__ import annotations

from pyspark.sql import SparkSession

from spokeline import schemas
from spokeline.cli.arguments import open_predictions_table, open_quarantine
from spokeline.ml.model_store import load_model
from spokeline.sources.landing import stream_file_arrivals, stream_trip_files
from spokeline.sources.parquet_table import ParquetTable
from spokeline.streaming import deduplication, demand, ingest, live_scoring
from spokeline.streaming.control import DEFAULT_INTERVAL, StreamingJob
from spokeline.streaming.stockouts import ALERT_MINUTES, StockoutAlerts


def score_live(
    spark: SparkSession,
    landing: str,
    model: str,
    predictions: str,
    state: str,
    interval: str = DEFAULT_INTERVAL,
    once: bool = False,
    files_per_batch: int = 1,
    multi_line: bool = False,
    console: bool = False,
    console_interval: str = live_scoring.CONSOLE_INTERVAL,
) -> None:
    """Score incoming trips and maintain the monitoring views.

    When any query terminates, stop the others and print the busiest stations and latest metrics.
    """
    duration_model = load_model(spark, model)
    trips = stream_trip_files(spark, landing, files_per_batch, multi_line)
    table = open_predictions_table(spark, predictions)
    with StreamingJob(spark, state, None if once else interval) as job:
        live_scoring.start_live_scoring(
            job,
            trips,
            duration_model,
            table,
            console_interval=console_interval if console else None,
        )
        job.wait()
    live_scoring.top_stations(spark).show(truncate=False)
    live_scoring.recent_metrics(spark).show(truncate=False)


def load_live(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    quarantine: str | None = None,
    interval: str = DEFAULT_INTERVAL,
    once: bool = False,
    files_per_batch: int = 0,
) -> None:
    """Parse, clean and load files as they arrive, writing each ride exactly once."""
    with StreamingJob(spark, state, None if once else interval) as job:
        ingest.start_continuous_load(
            job,
            stream_file_arrivals(spark, landing, files_per_batch),
            ingest.streamed_warehouse(spark, output),
            open_quarantine(spark, quarantine, output),
        )
        job.wait()


def dedupe_live(
    spark: SparkSession,
    landing: str,
    output: str,
    state: str,
    interval: str = DEFAULT_INTERVAL,
    once: bool = False,
    files_per_batch: int = 0,
    multi_line: bool = False,
) -> None:
    """Deduplicate incoming rides, keeping the first record received for each."""
    trips = stream_trip_files(spark, landing, files_per_batch, multi_line)
    output_table = ParquetTable(spark, output, schemas.RAW_TRIPS)
    with StreamingJob(spark, state, None if once else interval) as job:
        deduplication.start_deduplication(job, trips, output_table)
        job.wait()


def count_live(
    spark: SparkSession,
    landing: str,
    stations: str,
    output: str,
    state: str,
    lateness: str = demand.WATERMARK_DELAY,
    interval: str = DEFAULT_INTERVAL,
    once: bool = False,
    files_per_batch: int = 0,
    multi_line: bool = False,
) -> None:
    """Maintain <output>/station_demand, <output>/closed_hours and the station balance view."""
    trips = stream_trip_files(spark, landing, files_per_batch, multi_line)
    registry = ParquetTable(spark, stations, schemas.BIKE_STATIONS).read()
    demand_table = demand.demand_table(spark, f"{output}/station_demand")
    with StreamingJob(spark, state, None if once else interval) as job:
        demand.start_station_demand(job, trips, demand_table)
        demand.start_station_balance(job, trips, registry)
        late_data = demand.start_hourly_trip_counts(
            job, trips, f"{output}/closed_hours", lateness
        )
        job.wait(on_poll=late_data.report)


def alert_live(
    spark: SparkSession,
    status: str,
    output: str,
    state: str,
    alert_minutes: float = ALERT_MINUTES,
    interval: str = DEFAULT_INTERVAL,
    once: bool = False,
) -> None:
    """Raise and clear alerts for stations that stay empty or full; print open alerts on exit."""
    alerts = StockoutAlerts(spark, output, alert_minutes)
    with StreamingJob(spark, state, None if once else interval) as job:
        alerts.start(job, ParquetTable(spark, status, schemas.STATION_STATUS).stream())
        job.wait()
    alerts.read().filter("cleared_at IS NULL").show(truncate=False)
