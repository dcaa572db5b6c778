"""End-to-end CLI tests, from raw input files to tables, models and forecasts."""

from __future__ import annotations

from datetime import datetime

import pytest

from spokeline import schemas
from spokeline.cli import COMMANDS, main
from spokeline.plans import find_plans
from spokeline.sources.dataset import table_path
from spokeline.sources.parquet_table import publish
from tests.rows import create_df, raw_trip, ride, status_report, values, write_csv

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def read(spark):
    return lambda path: spark.read.parquet(str(path), recursiveFileLookup=True)


@pytest.mark.parametrize("command", COMMANDS)
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command.__name__.replace("_", "-"), "--help")
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_warehouse_from_initial_load_to_forecast(spark, tmp_path, inbox, read, capsys):
    cleaned, warehouse, stations = (
        tmp_path / name for name in ("cleaned", "trips", "stations")
    )
    ingest_args = ("ingest", inbox, cleaned, warehouse, "--only-changed", "--load-time")
    write_csv(inbox / "a.csv", [raw_trip("a"), raw_trip("a")])
    assert run(*ingest_args, "2025-03-08T02:00") == 0
    write_csv(inbox / "b.csv", [raw_trip("a", member_casual="casual"), raw_trip("b")])
    assert run(*ingest_args, "2025-03-08T23:00-02:00") == 0
    assert run(*ingest_args, "2025-03-10T02:00") == 0

    assert run("validate", warehouse, "--load-date", "2025-03-09") == 0
    assert "total_trips: 1" in capsys.readouterr().out
    assert run("validate", warehouse, "--load-date", "2025-03-10") == 1

    for day, exit_code in (("08", 0), ("09", 0), ("09", 0), ("10", 1)):
        assert (
            run("summarize-load", warehouse, f"2025-03-{day}", tmp_path / "summary")
            == exit_code
        )
    assert values(read(tmp_path / "summary"), "trips", "loads") == [(2, 2)]

    assert run("merge", cleaned, warehouse) == 0
    assert run("backfill", warehouse, "2024-07") == 0
    assert run("register-table", warehouse, "--name", "registered_trips") == 0
    stored = values(
        spark.table("registered_trips"), "ride_id", "member_casual", "period"
    )
    assert stored == [("a", "casual", "2024-07"), ("b", "member", "2024-07")]

    assert run("update-stations", inbox, stations) == 0
    output_args = (
        tmp_path / "issued",
        tmp_path / "models",
        "--current",
        tmp_path / "current",
    )
    assert run("forecast", warehouse, stations, *output_args) == 0
    assert values(read(tmp_path / "current"), "station_id") == ["A"] * 7 + ["B"] * 7


def test_quality_check_cleaning_and_charts(tmp_path, inbox, read):
    write_csv(inbox / "a.csv", [raw_trip("a"), raw_trip(None)])
    assert run("check-quality", inbox, tmp_path / "quality") == 1
    assert (
        run("check-quality", inbox, tmp_path / "quality", "--min-clean-percent", 50)
        == 0
    )

    assert (
        run("clean", inbox, tmp_path / "cleaned", "--csv-copy", tmp_path / "csv") == 0
    )
    assert (tmp_path / "csv" / "cleaned_a.csv").is_dir()
    assert run("explore", tmp_path / "cleaned", tmp_path / "charts") == 0
    assert values(read(tmp_path / "charts" / "hour"), "hour", "trips") == [(8, 1)]
    assert (
        read(tmp_path / "charts" / "duration").select("bin_start", "bin_end").count()
        == 50
    )


def test_strict_cleaning_accepts_file_after_header_is_corrected(tmp_path, inbox, read):
    clean_args = (
        "clean",
        inbox,
        tmp_path / "cleaned",
        "--only-changed",
        "--strict-header",
    )
    write_csv(inbox / "a.csv", [raw_trip("a")], schemas.REQUIRED_COLUMNS, modified=1000)
    assert run(*clean_args) == 0
    assert values(read(tmp_path / "cleaned"), "ride_id") == []

    write_csv(inbox / "a.csv", [raw_trip("a")], modified=2000)
    assert run(*clean_args) == 0
    assert values(read(tmp_path / "cleaned"), "ride_id") == ["a"]


def test_spreadsheet_export_requires_multi_line_and_time_format_options(
    tmp_path, inbox, read
):
    write_csv(
        inbox / "a.csv",
        [raw_trip(started_at="2024/07/01 7:00", end_station_name="a\nb")],
    )
    options = ("--multi-line", "--time-formats", "d.m.Y", "Y/m/d H:M")
    for args, expected_minutes in (
        (options[:1], []),
        (options[1:], []),
        (options, [70]),
    ):
        assert run("clean", inbox, tmp_path / "cleaned", *args) == 0
        assert (
            values(read(tmp_path / "cleaned"), "trip_duration_minutes")
            == expected_minutes
        )


def test_dashboard_and_alerts(tmp_path, inbox, empty_data, read, spark, capsys):
    write_csv(inbox / "a.csv", [raw_trip("a")])
    table_paths = (
        tmp_path / "trips",
        table_path(empty_data, "duration_model"),
        tmp_path / "scores",
    )
    assert run("dashboard", inbox, *table_paths, tmp_path / "out") == 0
    assert values(
        read(tmp_path / "out" / "dashboard"), "new_trips", "newly_scored"
    ) == [(1, 1)]

    reports = [
        status_report(hour, datetime(2024, 7, 1, hour), bikes=0) for hour in (8, 9)
    ]
    publish(create_df(spark, schemas.STATION_STATUS, reports), str(tmp_path / "status"))
    folders = (tmp_path / name for name in ("status", "alerts", "state"))
    assert run("alert-live", *folders, "--once") == 0
    assert "|empty|2024-07-01 09:00:00|NULL" in capsys.readouterr().out


def test_tune_challenge_adopt_and_score_commands(spark, tmp_path):
    rides = [ride(f"r{n}", distance=n / 10, ride_duration=n / 2) for n in range(1, 100)]
    features = tmp_path / "features"
    models = tmp_path / "models"
    publish(create_df(spark, schemas.PROCESSED_RIDES, rides), str(features))
    assert run("tune", features, models) == 0
    assert run("challenge", features, models, models) == 0
    assert len(list((models / "decisions").glob("*.json"))) == 2

    forest_stage_path = next(models.glob("versions/*/stages/*RandomForest*"))
    assert run("adopt", forest_stage_path, features, tmp_path / "adopted") == 0
    assert run("score", features, tmp_path / "adopted", tmp_path / "scores") == 0
    assert spark.read.parquet(str(tmp_path / "scores")).count() == len(rides)


def test_streaming_commands_process_available_data_and_exit(
    tmp_path, inbox, empty_data, read, capsys
):
    write_csv(inbox / "a.csv", [raw_trip("a"), raw_trip("a")])
    model, stations = (
        table_path(empty_data, name) for name in ("duration_model", "bike_stations")
    )

    def run_once(command: str, *inputs: str) -> int:
        return run(
            command, inbox, *inputs, tmp_path / command, tmp_path / "state", "--once"
        )

    assert run_once("score-live", model) == 0
    assert "Alder Square" in capsys.readouterr().out
    assert [
        run_once("load-live"),
        run_once("dedupe-live"),
        run_once("count-live", stations),
    ] == [0, 0, 0]

    assert values(read(tmp_path / "score-live"), "ride_id") == ["a", "a"]
    assert values(read(tmp_path / "load-live"), "ride_id") == ["a"]
    assert values(read(tmp_path / "dedupe-live"), "ride_id") == ["a"]
    assert (
        values(read(tmp_path / "count-live" / "station_demand"), "departures")
        == [2] * 4
    )


def test_plans_are_listed_and_run_by_name(tmp_path, awkward_data, read, capsys):
    assert run("list-plans") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(find_plans())
    assert (
        run(
            "run-plan",
            "duration_histogram",
            awkward_data,
            "--output",
            tmp_path / "bins",
        )
        == 0
    )
    assert read(tmp_path / "bins").count() == 50
    with pytest.raises(ValueError, match="no plan named"):
        run("run-plan", "typo", awkward_data)
