"""File-based streaming tests covering multiple batches, late data, failures and restarts."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from spokeline import schemas
from spokeline.ml.duration import ForestSize, fit_forest
from spokeline.ml.node_forest import NodeForest
from spokeline.operators.features import add_live_features
from spokeline.operators.predictions import window_metrics
from spokeline.plans import streams
from spokeline.sources.dataset import read_table
from spokeline.sources.landing import stream_trip_files
from spokeline.sources.parquet_table import ParquetTable
from spokeline.streaming import deduplication, demand, ingest, live_scoring
from spokeline.streaming.control import StreamingJob
from spokeline.streaming.live_scoring import METRICS_VIEW, STATION_VIEW
from spokeline.streaming.outcomes import OutcomeMatcher
from spokeline.streaming.views import publish_view
from tests.comparison import assert_tables_equal, run_sql
from tests.rows import (
    create_df,
    raw_trip,
    small_forest,
    stored_trip,
    values,
    write_csv,
    write_dataset,
)

NOON = datetime(2024, 7, 1, 12)


@pytest.fixture
def once(spark, tmp_path):
    """Return a factory for jobs that share checkpoints, process available data and stop."""
    return lambda: StreamingJob(spark, str(tmp_path / "state"), interval=None)


@pytest.fixture
def lose_last_commit(tmp_path):
    """Return a function that simulates a crash between writing a batch and committing it."""

    def delete_last_commit(query_name: str) -> None:
        commits_dir = tmp_path / "state" / "checkpoints" / query_name / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    return delete_last_commit


@pytest.fixture
def trips(spark, inbox):
    return stream_trip_files(spark, str(inbox))


@pytest.fixture(scope="module")
def model(spark):
    return NodeForest(create_df(spark, schemas.DURATION_MODEL, small_forest()))


@pytest.fixture
def predictions(spark, tmp_path):
    return live_scoring.predictions_table(spark, str(tmp_path / "predictions"))


def test_batch_replay_is_idempotent_for_predictions_and_totals(
    spark, inbox, once, lose_last_commit, trips, model, predictions, caplog
):
    def run_scoring() -> list:
        spark.catalog.dropTempView(STATION_VIEW)
        live_scoring.start_live_scoring(
            once(), trips, model, predictions, [STATION_VIEW]
        )
        return values(spark.table(STATION_VIEW), "total_trips")

    caplog.set_level(logging.INFO, "spokeline")
    write_csv(
        inbox / "a.csv", [raw_trip("a"), raw_trip("a"), raw_trip("b", end_lat=None)]
    )
    assert run_scoring() == [2]
    assert "Scored 2 trips and skipped 1" in caplog.text

    lose_last_commit("scoring")
    lose_last_commit(STATION_VIEW)
    write_csv(inbox / "b.csv", [raw_trip("c")], modified=1000)
    assert run_scoring() == [3]

    write_csv(inbox / "a.csv", [raw_trip("not read again")])
    assert run_scoring() == [3]
    assert values(predictions.read(), "ride_id") == ["a", "a", "c"]


def test_job_with_new_checkpoint_is_not_treated_as_replay(
    spark, tmp_path, model, predictions
):
    for name in ("first", "second"):
        write_csv(tmp_path / name / "a.csv", [raw_trip(name)])
        job = StreamingJob(spark, str(tmp_path / f"{name}-state"), interval=None)
        trips = stream_trip_files(spark, str(tmp_path / name))
        live_scoring.start_live_scoring(job, trips, model, predictions, views=())
    assert values(predictions.read(), "ride_id") == ["first", "second"]


def test_running_job_publishes_views_after_each_batch_and_expires_old_snapshots(
    spark, tmp_path, inbox, trips, model, predictions
):
    with StreamingJob(spark, str(tmp_path / "state"), "0 seconds") as job:
        live_scoring.start_live_scoring(job, trips, model, predictions)
        assert live_scoring.top_stations(spark).isEmpty()
        for batch_num in range(1, 5):
            write_csv(inbox / f"{batch_num}.csv", [raw_trip()])
            job.catch_up()
            assert values(live_scoring.top_stations(spark), "place", "total_trips") == [
                (1, batch_num)
            ]
        assert sum(values(live_scoring.recent_metrics(spark), "total_predictions")) == 4
    assert not spark.streams.active
    assert len(list((tmp_path / "state" / "views" / STATION_VIEW).iterdir())) == 3


def test_query_failure_stops_all_other_queries(
    spark, tmp_path, inbox, trips, model, predictions
):
    job = StreamingJob(spark, str(tmp_path / "state"), "1 second")
    live_scoring.start_live_scoring(
        job, trips, model, predictions, console_interval="1 second"
    )
    assert len(spark.streams.active) == 4
    write_csv(inbox / "wrong order.csv", [raw_trip()], schemas.TRIP_COLUMNS[::-1])
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert not spark.streams.active
    assert predictions.read().isEmpty()


def test_fitted_forest_streaming_predictions_match_batch(
    spark, awkward_data, inbox, once, trips, predictions
):
    forest = fit_forest(
        read_table(spark, awkward_data, "processed_rides"), ForestSize(3, 3)
    )
    rows = [raw_trip(str(i), end_lat=43 + i / 50) for i in range(6)]
    write_csv(inbox / "a.csv", rows[:1])
    write_csv(inbox / "b.csv", rows[1:])
    live_scoring.start_live_scoring(once(), trips, forest, predictions, views=())

    batch_df = forest.predict(
        add_live_features(create_df(spark, schemas.RAW_TRIPS, rows))
    )
    columns = ("ride_id", "predicted_duration")
    assert_tables_equal(predictions.read().select(*columns), batch_df.select(*columns))
    assert len(set(values(predictions.read(), "processing_timestamp"))) == 2


def test_processing_time_window_metrics_reconcile_with_overall_accuracy(
    spark, awkward_data
):
    windows_df = streams.stream_wall_clock_metrics(spark, awkward_data)
    totals_df = windows_df.selectExpr(
        "sum(total_predictions) AS predictions",
        "sum(accuracy_within_5_mins * total_predictions) AS hits",
    )
    expected_sql = f"""
        SELECT count(*) AS predictions,
               count(*) FILTER (abs(predicted_duration - ride_duration) <= 5)::DOUBLE AS hits
        FROM ({streams.STREAM_SCORE_TRIPS_SQL})"""
    assert_tables_equal(totals_df, run_sql(expected_sql, awkward_data))
    assert windows_df.filter(
        "window_end - window_start != INTERVAL 5 MINUTES"
    ).isEmpty()
    assert windows_df.filter(
        "window_start NOT BETWEEN now() - INTERVAL 1 HOUR AND now()"
    ).isEmpty()


def test_metrics_are_independent_of_arrival_order(spark, tmp_path, awkward_data, once):
    predictions_df = read_table(spark, awkward_data, "ride_predictions")
    predictions_df.repartition(4).write.parquet(str(tmp_path / "log"))
    reader = spark.readStream.schema(predictions_df.schema).option(
        "maxFilesPerTrigger", 1
    )
    shuffled_df = reader.parquet(str(tmp_path / "log"))
    query = publish_view(once(), METRICS_VIEW, window_metrics(shuffled_df))

    assert query.lastProgress.batchId == 3
    expected = run_sql(streams.STREAM_PREDICTION_METRICS_SQL, awkward_data)
    assert_tables_equal(spark.table(METRICS_VIEW), expected)


def test_deduplication_state_persists_across_replay_and_restart(
    spark, tmp_path, inbox, once, lose_last_commit, trips
):
    output_table = ParquetTable(spark, str(tmp_path / "rides"), schemas.RAW_TRIPS)
    write_csv(inbox / "b.csv", [raw_trip("a"), raw_trip("a"), raw_trip("NA")])
    deduplication.start_deduplication(once(), trips, output_table)
    lose_last_commit("deduplication")
    write_csv(inbox / "a.csv", [raw_trip("a", started_at="2020-01-01"), raw_trip("b")])
    deduplication.start_deduplication(once(), trips, output_table)

    assert values(output_table.read(), "ride_id", "source_file") == [
        ("a", "b.csv"),
        ("b", "a.csv"),
    ]


def test_console_sink_prints_all_rows_and_preserves_session_config(
    spark, inbox, once, trips, model, predictions
):
    original_conf = spark.conf.getAll
    ride_ids = [f"a ride with a very long id, number {i:02d}" for i in range(30)]
    write_csv(inbox / "a.csv", map(raw_trip, ride_ids))
    jvm = spark._jvm
    captured_output = jvm.java.io.ByteArrayOutputStream()
    console = getattr(getattr(jvm.scala, "Console$"), "MODULE$")
    console.setOutDirect(jvm.java.io.PrintStream(captured_output))
    try:
        live_scoring.start_live_scoring(
            once(), trips, model, predictions, (), "1 second"
        )
    finally:
        console.setOutDirect(jvm.System.out)
    assert all(ride_id in captured_output.toString() for ride_id in ride_ids)
    assert spark.conf.getAll == original_conf


def test_late_trip_updates_past_windows_and_replay_does_not_double_count(
    spark, tmp_path, inbox, once, lose_last_commit, trips
):
    table = demand.demand_table(spark, str(tmp_path / "demand"))
    write_csv(inbox / "a.csv", [raw_trip(started_at="2024-07-01 00:30:00")])
    demand.start_station_demand(once(), trips, table)
    lose_last_commit("station_demand")
    write_csv(inbox / "b.csv", [raw_trip(started_at="2024-07-01 00:14:59")])
    demand.start_station_demand(once(), trips, table)

    windows = values(table.read(), "window_start", "departures")
    assert windows[0][0] == datetime(2024, 6, 30, 23, 15)
    assert [departures for _, departures in windows] == [1, 1, 2, 2, 1, 1]


def test_hourly_counts_emit_once_evict_state_and_report_late_trips(
    spark, tmp_path, inbox, once, trips
):
    output_path = str(tmp_path / "hours")
    write_csv(inbox / "a.csv", [raw_trip(), raw_trip(started_at="2024-07-02 09:00:00")])
    assert demand.start_hourly_trip_counts(once(), trips, output_path).report() == 0
    write_csv(inbox / "b.csv", [raw_trip()])
    job = once()
    assert demand.start_hourly_trip_counts(job, trips, output_path).report() == 1

    hourly_counts = values(spark.read.parquet(output_path), "window_start", "trips")
    assert hourly_counts == [(datetime(2024, 7, 1, 8), 1)]
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 1


def test_closed_windows_count_at_least_all_on_time_trips(spark, data_dir):
    trips_df = add_live_features(read_table(spark, data_dir, "raw_trips")).dropna(
        subset="started_at_ts"
    )
    total_counts, on_time_counts, watermark = Counter(), Counter(), datetime.min
    for _, rows in groupby(
        values(trips_df, "source_file", "started_at_ts"), lambda row: row[0]
    ):
        event_times = [event_time for _, event_time in rows]
        for event_time in event_times:
            hour_end = event_time.replace(
                minute=0, second=0, microsecond=0
            ) + timedelta(hours=1)
            total_counts[hour_end] += 1
            on_time_counts[hour_end] += event_time > watermark
        watermark = max(watermark, max(event_times) - timedelta(hours=24))

    output_rows = values(
        streams.stream_closed_windows(spark, data_dir), "window_end", "trips"
    )
    counts = Counter(dict(output_rows))
    closed_windows = {hour_end for hour_end in total_counts if hour_end <= watermark}
    assert len(counts) == len(output_rows)
    assert counts.keys() <= closed_windows
    assert all(
        on_time_counts[hour_end] <= counts[hour_end] <= total_counts[hour_end]
        for hour_end in closed_windows
    )


def test_station_balance_deduplicates_trips_and_keeps_latest_departure(
    spark, inbox, once, trips
):
    stations_df = create_df(
        spark, schemas.BIKE_STATIONS, [{"station_id": "A", "capacity": 9}]
    )
    write_csv(inbox / "a.csv", [raw_trip()])
    demand.start_station_balance(once(), trips, stations_df)
    duplicate_trip = raw_trip(started_at="7/1/2024 8:00")
    late_trip = raw_trip(started_at="2024-01-01")
    write_csv(inbox / "b.csv", [duplicate_trip, late_trip])
    demand.start_station_balance(once(), trips, stations_df)

    balances = values(
        spark.table(demand.BALANCE_VIEW), "capacity", "net_flow", "last_departure"
    )
    assert balances == [(9, -2, datetime(2024, 7, 1, 8)), (None, 2, None)]


def test_prediction_stays_pending_until_matched_or_timed_out(spark, tmp_path, once):
    predictions_table = ParquetTable(
        spark, str(tmp_path / "log"), schemas.RIDE_PREDICTIONS
    ).open()
    trips_table = ParquetTable(
        spark, str(tmp_path / "warehouse"), schemas.BIKE_TRIPS
    ).open()
    matcher = OutcomeMatcher(spark, str(tmp_path / "matcher"))

    def run_matcher() -> list:
        matcher.start(once(), predictions_table.stream(), trips_table.stream())
        return values(
            matcher.with_outcomes(predictions_table.read()),
            "ride_id",
            "matched",
            "absolute_error",
        )

    prediction_rows = [
        {
            "ride_id": ride_id,
            "processing_timestamp": NOON,
            "predicted_duration": minutes,
        }
        for ride_id, minutes in (("r1", 12.0), ("r1", 7.0), ("r2", 12.0))
    ]
    predictions_table.append(
        create_df(spark, predictions_table.schema, prediction_rows)
    )
    assert run_matcher() == []

    loaded_trip = stored_trip(1, created_at=NOON + timedelta(hours=48))
    trips_table.append(create_df(spark, trips_table.schema, [loaded_trip]))
    matcher.advance(loaded_trip["created_at"])
    assert run_matcher() == [("r1", True, 2.0), ("r1", True, 3.0)]

    matcher.advance(NOON + timedelta(hours=50))
    assert run_matcher()[2:] == [("r2", False, None)]


def test_far_future_predictions_are_flushed_at_end_of_stream(spark, tmp_path):
    max_date = datetime(9999, 12, 31)
    timestamps = {"r1": max_date, "r2": max_date, "r3": 2**63 - 2}
    data_dir = write_dataset(
        tmp_path,
        ride_predictions=[
            {"ride_id": ride_id, "processing_timestamp": timestamps[ride_id]}
            for ride_id in timestamps
        ],
        bike_trips=[stored_trip(1, created_at=max_date)],
    )
    outcomes = values(
        streams.stream_match_outcomes(spark, data_dir), "ride_id", "matched"
    )
    assert outcomes == [("r1", True), ("r2", False), ("r3", False)]
