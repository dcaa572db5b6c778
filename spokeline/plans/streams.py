"""Plans that run the streaming jobs by replaying a dataset's full history.

Input is replayed in two waves. Unless a plan says otherwise, the job is stopped after the first
and restarted from its checkpoint for the second.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from spokeline import schemas
from spokeline.jobs import scoring, training
from spokeline.ml.duration import DurationModel
from spokeline.ml.model_store import load_model
from spokeline.operators.predictions import reconcile_with_totals, window_metrics
from spokeline.parallel import run_concurrently
from spokeline.plans import sql_fragments as sql
from spokeline.plans.deliveries import READ_TRIP_CSV_SQL
from spokeline.plans.sandbox import (
    create_model_store,
    create_quarantine,
    load_saved_model,
)
from spokeline.scratch import materialize, new_scratch_path
from spokeline.sources.dataset import read_table, read_tables
from spokeline.sources.landing import stream_file_arrivals, stream_trip_files
from spokeline.sources.parquet_table import ParquetTable
from spokeline.streaming import deduplication, demand, ingest, live_scoring
from spokeline.streaming.control import StreamingJob
from spokeline.streaming.live_scoring import METRICS_VIEW, STATION_VIEW
from spokeline.streaming.outcomes import OutcomeMatcher
from spokeline.streaming.replay import Replay
from spokeline.streaming.stockouts import ALERT_MINUTES, StockoutAlerts
from spokeline.streaming.views import publish_view

# A zero trigger interval starts a micro-batch as soon as data is available.
_IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"

_LIVE_SCORES_CTE = f"RECURSIVE {sql.LIVE_FEATURES_CTE}, {sql.scored_rides_cte('live')}"


def _create_trip_replay(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = schemas.TRIP_COLUMNS
) -> tuple[Replay, DataFrame]:
    """Return an unstarted replay of the dataset's trip files and the raw trip stream it feeds."""
    raw_df = read_table(spark, data_dir, "raw_trips").select(*columns, "source_file")
    replay = Replay.by_file(raw_df)
    return replay, replay.stream(raw_df.schema)


def _create_prediction_replay(
    spark: SparkSession, data_dir: str
) -> tuple[Replay, DataFrame]:
    """Return an unstarted replay of the prediction log and the stream it feeds."""
    predictions_df = read_table(spark, data_dir, "ride_predictions")
    durations_df = predictions_df.select(
        "ride_duration", "predicted_duration", "processing_timestamp"
    )
    replay = Replay.by_quarter(durations_df, "processing_timestamp")
    return replay, replay.stream(durations_df.schema)


def _create_catch_up_job(replay: Replay) -> StreamingJob:
    """Create a job that resumes from its checkpoint, processes all available data and stops."""
    return StreamingJob(replay.spark, f"{replay.folder}/job", interval=None)


def _iter_catch_up_jobs(replay: Replay) -> Iterator[StreamingJob]:
    """Yield a catch-up job after each replay wave."""
    return (_create_catch_up_job(replay) for _ in replay.waves())


def _score(
    jobs: Iterable[StreamingJob],
    trip_stream: DataFrame,
    model: DurationModel,
    views: Collection[str],
) -> DataFrame:
    """Start live scoring on each job in turn and return the predictions table."""
    spark = trip_stream.sparkSession
    table = live_scoring.predictions_table(
        spark, new_scratch_path(spark, "predictions")
    )
    for job in jobs:
        live_scoring.start_live_scoring(job, trip_stream, model, table, views)
    return table.read()


def stream_score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run live scoring on every CSV file with both views enabled and return the predictions."""
    replay = Replay.as_csv(read_table(spark, data_dir, "raw_trips"))
    trip_stream = stream_trip_files(
        spark, replay.landing, files_per_batch=None, multi_line=True
    )
    predictions_df = _score(
        _iter_catch_up_jobs(replay),
        trip_stream,
        load_saved_model(spark, data_dir),
        live_scoring.VIEWS,
    )
    return predictions_df.select(*schemas.PREDICTIONS.names)


STREAM_SCORE_TRIPS_SQL = (
    f"WITH {_LIVE_SCORES_CTE} SELECT {sql.PREDICTION_COLUMNS} FROM scored"
)


def score_into_shared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append batch and then live predictions to the same table and return its rows."""
    model = load_saved_model(spark, data_dir)
    table = live_scoring.predictions_table(
        spark, new_scratch_path(spark, "predictions")
    )
    _, (replay, trip_stream) = run_concurrently(
        spark,
        lambda: scoring.score_rides(
            read_table(spark, data_dir, "processed_rides"), model, table
        ),
        lambda: _create_trip_replay(spark, data_dir),
    )
    for job in _iter_catch_up_jobs(replay):
        live_scoring.start_live_scoring(job, trip_stream, model, table, views=())
    writer = when(isnull("processing_timestamp"), "batch").otherwise("live")
    return table.read().select(*schemas.RIDE_PREDICTIONS.names, writer.alias("writer"))


# Excludes processing_timestamp because it depends on wall-clock time.
SHARED_PREDICTIONS_SQL = f"""
(WITH {_LIVE_SCORES_CTE}
 SELECT {sql.PREDICTION_COLUMNS}, start_station_name, member_casual, 'live' AS writer FROM scored)
UNION ALL
(WITH RECURSIVE {sql.scored_rides_cte("processed_rides")}
 SELECT {sql.PREDICTION_COLUMNS}, NULL, NULL, 'batch' FROM scored)"""


def stream_station_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live job's running totals per start station after all trips are processed."""
    replay, trip_stream = _create_trip_replay(spark, data_dir)
    _score(
        _iter_catch_up_jobs(replay),
        trip_stream,
        load_saved_model(spark, data_dir),
        [STATION_VIEW],
    )
    return spark.table(STATION_VIEW)


# Excludes last_update because it depends on wall-clock time.
STATION_TOTALS_SQL = f"""
WITH {_LIVE_SCORES_CTE}
SELECT start_station_id, start_station_name, count(*) AS total_trips,
       avg(ride_duration) AS actual_avg_duration, avg(predicted_duration) AS predicted_avg_duration,
       {sql.RIDER_COUNTS}
FROM scored GROUP BY 1, 2"""


def stream_wall_clock_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live job's accuracy metrics per five-minute processing-time window."""
    replay, trip_stream = _create_trip_replay(spark, data_dir)
    _score(
        _iter_catch_up_jobs(replay),
        trip_stream,
        load_saved_model(spark, data_dir),
        [METRICS_VIEW],
    )
    return spark.table(METRICS_VIEW)


def live_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ten busiest start stations from the view while the job is still running."""
    replay, trip_stream = _create_trip_replay(spark, data_dir)
    with StreamingJob(
        spark, f"{replay.folder}/job", _IMMEDIATE_TRIGGER_INTERVAL
    ) as job:
        _score([job], trip_stream, load_saved_model(spark, data_dir), [STATION_VIEW])
        for _ in replay.waves():
            job.catch_up()
        return materialize(live_scoring.top_stations(spark), "top-stations")


LIVE_TOP_STATIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY total_trips DESC, start_station_id, start_station_name)::INT
           AS place, * EXCLUDE (start_station_id)
FROM ({STATION_TOTALS_SQL}) QUALIFY place <= 10"""


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile written predictions with the running totals per station after two job restarts.

    The first restart processes the second half of the files, and the second has no new input.
    """
    replay, trip_stream = _create_trip_replay(spark, data_dir)
    jobs = chain(_iter_catch_up_jobs(replay), [_create_catch_up_job(replay)])
    predictions_df = _score(
        jobs, trip_stream, load_saved_model(spark, data_dir), [STATION_VIEW]
    )
    return reconcile_with_totals(predictions_df, spark.table(STATION_VIEW))


STREAM_RESTART_RECOVERY_SQL = f"""
WITH {_LIVE_SCORES_CTE}
SELECT start_station_id, count(*) AS written_rows, count(DISTINCT ride_id) AS distinct_rides,
       avg(predicted_duration) AS predicted_avg_duration, count(*) AS running_trips
FROM scored GROUP BY 1"""


def stream_score_with_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the feature table, save and reload it, then use it to score the stream."""
    store = create_model_store(spark)
    _, (replay, trip_stream) = run_concurrently(
        spark,
        lambda: training.train(read_table(spark, data_dir, "processed_rides"), store),
        lambda: _create_trip_replay(spark, data_dir),
    )
    predictions_df = _score(
        _iter_catch_up_jobs(replay),
        trip_stream,
        load_model(spark, store.folder),
        views=(),
    )
    return predictions_df.select(
        "ride_id", *schemas.FEATURES, "ride_duration", "predicted_duration"
    )


def stream_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full prediction log and return accuracy metrics windowed by logged timestamp."""
    replay, prediction_stream = _create_prediction_replay(spark, data_dir)
    for job in _iter_catch_up_jobs(replay):
        publish_view(job, METRICS_VIEW, window_metrics(prediction_stream))
    return spark.table(METRICS_VIEW)


STREAM_PREDICTION_METRICS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTES, processing_timestamp) AS window_start,
       time_bucket(INTERVAL 5 MINUTES, processing_timestamp) + INTERVAL 5 MINUTES AS window_end,
       avg(miss) AS mean_absolute_error, count(*) AS total_predictions,
       count(*) FILTER (miss <= 5) / count(*) AS accuracy_within_5_mins
FROM (SELECT *, abs(predicted_duration - ride_duration) AS miss FROM ride_predictions)
WHERE processing_timestamp IS NOT NULL GROUP BY 1, 2"""


def live_recent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five latest accuracy windows from the view while the job is still running."""
    replay, prediction_stream = _create_prediction_replay(spark, data_dir)
    with StreamingJob(
        spark, f"{replay.folder}/job", _IMMEDIATE_TRIGGER_INTERVAL
    ) as job:
        publish_view(job, METRICS_VIEW, window_metrics(prediction_stream))
        for _ in replay.waves():
            job.catch_up()
        return materialize(live_scoring.recent_metrics(spark), "recent-metrics")


LIVE_RECENT_METRICS_SQL = (
    f"{STREAM_PREDICTION_METRICS_SQL} ORDER BY window_end DESC LIMIT 5"
)


def stream_csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw CSV files into an empty warehouse and return its rows."""
    replay = Replay.as_text(read_table(spark, data_dir, "trip_csv_lines"))
    file_stream = stream_file_arrivals(spark, replay.landing)
    warehouse = ingest.streamed_warehouse(spark, f"{replay.folder}/warehouse")
    quarantine = create_quarantine(spark)
    for job in _iter_catch_up_jobs(replay):
        ingest.start_continuous_load(job, file_stream, warehouse, quarantine)
    return warehouse.read()


STREAM_CSV_TO_WAREHOUSE_SQL = f"""
WITH csv_trips AS ({READ_TRIP_CSV_SQL}), {sql.cleaned("csv_trips")}
SELECT * FROM cleaned WHERE NOT {sql.EXCEEDS_LENGTH_LIMIT}
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY source_file, {sql.DEDUPE_ORDER}) = 1"""


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream by ride ID, keeping the first record seen."""
    replay, trip_stream = _create_trip_replay(spark, data_dir)
    output_table = ParquetTable(spark, f"{replay.folder}/rides", schemas.RAW_TRIPS)
    for job in _iter_catch_up_jobs(replay):
        deduplication.start_deduplication(job, trip_stream, output_table)
    return output_table.read()


STREAM_DEDUPE_TRIPS_SQL = f"""
SELECT * FROM raw_trips WHERE {sql.null_if_missing("ride_id")} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY source_file, {sql.TRIP_COLUMNS}) = 1"""


def stream_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station departures, including late data, in one-hour windows with a 15-minute slide."""
    replay, trip_stream = _create_trip_replay(spark, data_dir)
    table = demand.demand_table(spark, f"{replay.folder}/demand")
    for job in _iter_catch_up_jobs(replay):
        demand.start_station_demand(job, trip_stream, table)
    return table.read()


STREAM_STATION_DEMAND_SQL = f"""
WITH {sql.cleaned()}
SELECT start_station_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS departures, count(*) FILTER (member_casual = 'member') AS member_trips
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, started_at) - to_minutes(unnest([0, 15, 30, 45]))
                    AS window_start FROM cleaned)
GROUP BY 1, 2, 3"""


def stream_closed_windows(
    spark: SparkSession, data_dir: str, lateness: str = demand.WATERMARK_DELAY
) -> DataFrame:
    """Return the final trip counts for hourly windows closed by the watermark."""
    replay, trip_stream = _create_trip_replay(spark, data_dir, ["started_at"])
    output_path = f"{replay.folder}/hours"
    for job in _iter_catch_up_jobs(replay):
        demand.start_hourly_trip_counts(
            job, trip_stream, output_path, lateness
        ).report()
    return spark.read.schema(demand.CLOSED_HOURS).parquet(output_path)


def stream_station_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live view of departures and arrivals per station after all trips are processed."""
    replay, trip_stream = _create_trip_replay(spark, data_dir)
    stations_df = read_table(spark, data_dir, "bike_stations")
    for job in _iter_catch_up_jobs(replay):
        demand.start_station_balance(job, trip_stream, stations_df)
    return spark.table(demand.BALANCE_VIEW)


STREAM_STATION_BALANCE_SQL = f"""
WITH {sql.cleaned()},
moves AS (
    SELECT unnest([start_station_id, end_station_id]) AS station_id,
           unnest([started_at, ended_at]) AS event_time, unnest([-1, 1]) AS change
    FROM (SELECT DISTINCT {", ".join(schemas.REQUIRED_COLUMNS)} FROM cleaned))
SELECT station_id, station_name, capacity, {sql.FLOW_COUNTS},
       max(event_time) FILTER (change < 0) AS last_departure,
       max(event_time) FILTER (change > 0) AS last_arrival
FROM moves LEFT JOIN bike_stations USING (station_id) GROUP BY 1, 2, 3"""


def stream_stockout_alerts(
    spark: SparkSession, data_dir: str, alert_minutes: float = ALERT_MINUTES
) -> DataFrame:
    """Replay all status reports and return alerts for stations that stayed empty or full."""
    status_df = read_table(spark, data_dir, "station_status")
    replay = Replay.in_halves(status_df, "reported_at")
    alerts = StockoutAlerts(spark, f"{replay.folder}/alerts", alert_minutes)
    for job in _iter_catch_up_jobs(replay):
        alerts.start(job, replay.stream(status_df.schema))
    return alerts.read()


STREAM_STOCKOUT_ALERTS_SQL = f"""
WITH {sql.STATUS_READINGS_CTE},
states AS (
    SELECT *, CASE WHEN bikes_available = 0 THEN 'empty' WHEN docks_available = 0 THEN 'full' END
                  AS state,
           row_number() OVER series AS place, lead(reported_at) OVER series AS following
    FROM readings WINDOW series AS (PARTITION BY station_id ORDER BY reported_at)),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY station_id, state ORDER BY place) AS run
    FROM states WHERE state IS NOT NULL)
SELECT station_id, began_at, state,
       min(reported_at) FILTER (reported_at - INTERVAL 30 MINUTES >= began_at) AS alerted_at,
       last(following ORDER BY place) AS cleared_at, count(*) AS readings
FROM (SELECT *, min(reported_at) OVER (PARTITION BY station_id, state, run) AS began_at FROM runs)
GROUP BY 1, 2, 3 HAVING alerted_at IS NOT NULL"""


def stream_match_outcomes(
    spark: SparkSession, data_dir: str, wait_hours: int = 48
) -> DataFrame:
    """Left join each logged prediction to its trip, if loaded within the next ``wait_hours``."""
    predictions_df, trips_df = read_tables(
        spark, data_dir, "ride_predictions", "bike_trips"
    )
    prediction_events_df = predictions_df.select("ride_id", "processing_timestamp")
    load_events_df = trips_df.select("ride_id", "created_at", "trip_duration_minutes")
    prediction_replay, load_replay = run_concurrently(
        spark,
        lambda: Replay.by_quarter(prediction_events_df, "processing_timestamp"),
        lambda: Replay.by_quarter(load_events_df, "created_at"),
    )
    matcher = OutcomeMatcher(spark, f"{prediction_replay.folder}/matcher", wait_hours)
    for job, is_last in zip(
        _iter_catch_up_jobs(prediction_replay), load_replay.waves()
    ):
        if is_last:
            matcher.advance()
        matcher.start(
            job,
            prediction_replay.stream(prediction_events_df.schema),
            load_replay.stream(load_events_df.schema),
        )
    return matcher.with_outcomes(predictions_df, has_ended=True)


STREAM_MATCH_OUTCOMES_SQL = """
SELECT p.ride_id, processing_timestamp, predicted_duration, t.id IS NOT NULL AS matched,
       trip_duration_minutes AS actual_duration, created_at AS loaded_at,
       abs(predicted_duration - trip_duration_minutes) AS absolute_error
FROM ride_predictions p LEFT JOIN bike_trips t ON t.ride_id = p.ride_id
 AND created_at BETWEEN processing_timestamp AND processing_timestamp + INTERVAL 48 HOURS
WHERE p.ride_id IS NOT NULL AND processing_timestamp IS NOT NULL"""
