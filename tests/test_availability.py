"""Tests for availability, lost departures and streaming alerts from station status reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from spokeline import schemas
from spokeline.operators.availability import daily_availability, lost_departures
from spokeline.plans.streams import STREAM_STOCKOUT_ALERTS_SQL
from spokeline.sources.dataset import read_table
from spokeline.sources.layers import LayeredTable
from spokeline.sources.parquet_table import ParquetTable
from spokeline.streaming.control import StreamingJob
from spokeline.streaming.stockouts import StockoutAlerts
from tests.comparison import assert_tables_equal, run_sql
from tests.faults import stop_at_call
from tests.rows import create_df, records, status_report, stored_trip, values


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 08:00 on Monday, 1 July 2024."""
    return datetime(2024, 7, 1, 8) + timedelta(minutes=minutes)


def status(spark, *reports):
    return create_df(spark, schemas.STATION_STATUS, reports)


@pytest.fixture
def follow(spark, tmp_path):
    """Provide a function that appends reports, restarts the alert job and returns its alerts."""
    status_table = ParquetTable(
        spark, str(tmp_path / "status"), schemas.STATION_STATUS
    ).open()

    def process_reports(*reports: dict):
        status_table.append(status(spark, *reports))
        alerts = StockoutAlerts(spark, str(tmp_path / "alerts"))
        alerts.start(
            StreamingJob(spark, str(tmp_path / "state"), interval=None),
            status_table.stream(),
        )
        return alerts.read()

    return process_reports


def test_reading_is_forward_filled_up_to_two_hours_and_across_midnight(spark):
    reports = status(
        spark,
        status_report(1, at(900), bikes=9),
        status_report(2, at(900), bikes=0),
        status_report(3, at(910), bikes=-1),
        status_report(4, at(945), bikes=4, docks=0),
    )
    stations = create_df(
        spark, schemas.BIKE_STATIONS, [{"station_id": "A", "capacity": 8}]
    )
    availability = daily_availability(reports, stations)
    assert values(availability, *availability.columns) == [
        ("A", date(2024, 7, 1), 60, 45, 15, 1, 0.125),
        ("A", date(2024, 7, 2), 105, 0, 105, 4, 0.5),
    ]


def test_lost_departures_are_estimated_from_same_hour_departure_rate(spark):
    minutes_per_day = 24 * 60
    reports = status(
        spark, status_report(1, at(0), 3), status_report(2, at(minutes_per_day + 30), 0)
    )
    start_times = [at(-1), at(0), at(10), at(59), at(120), at(minutes_per_day + 40)]
    trips = create_df(
        spark, schemas.BIKE_TRIPS, [stored_trip(0, start) for start in start_times]
    )
    assert tuple(lost_departures(reports, trips).first()) == ("A", 120, 120, 3, 1.5)
    assert (
        lost_departures(reports, trips, min_stocked_minutes=61).first().lost_departures
        == 0
    )


def test_alert_is_published_while_open_and_updated_by_corrections(follow, caplog):
    def get_alerts_after(*reports: dict) -> list:
        return values(
            follow(*reports), "began_at", "alerted_at", "cleared_at", "readings"
        )

    assert (
        get_alerts_after(status_report(1, at(0), 0), status_report(2, at(29), 0)) == []
    )
    assert get_alerts_after(status_report(3, at(30), 0)) == [(at(0), at(30), None, 3)]
    assert get_alerts_after(status_report(4, at(50), 2)) == [(at(0), at(30), at(50), 3)]
    correction = status_report(5, at(50), 0)
    late_report = status_report(6, at(0), 7)
    assert get_alerts_after(correction, late_report) == [(at(0), at(30), None, 4)]
    assert "Ignored 1 readings" in caplog.text

    with pytest.raises(StreamingQueryException), stop_at_call(LayeredTable, "replace"):
        get_alerts_after(status_report(7, at(60), 2), status_report(8, at(70), 2))
    assert get_alerts_after() == [(at(0), at(30), at(60), 4)]


def test_alerts_are_independent_of_micro_batch_boundaries(spark, awkward_data, follow):
    status_df = read_table(spark, awkward_data, "station_status").dropna(
        subset="reported_at"
    )
    for reports in batched(records(status_df.orderBy("reported_at")), 97):
        alerts = follow(*reports)
    expected = run_sql(STREAM_STOCKOUT_ALERTS_SQL, awkward_data)
    assert expected.num_rows > 20
    assert_tables_equal(alerts, expected)
