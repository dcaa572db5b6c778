"""Tests for reports, using small inputs and hand-calculated expected values."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from spokeline import schemas
from spokeline.operators import (
    features,
    forecasts,
    load_checks,
    quality,
    register,
    ridership,
)
from spokeline.operators.predictions import compute_calibration
from tests.rows import create_df, raw_trip, ride, stored_trip, values


def trips(spark, *rows):
    return create_df(spark, schemas.BIKE_TRIPS, rows)


def stations(spark, *rows):
    records = (dict(zip(schemas.BIKE_STATIONS.names, row)) for row in rows)
    return create_df(spark, schemas.BIKE_STATIONS, records)


def test_audit_reports_all_violations_per_trip(spark):
    stored_trips = trips(
        spark,
        stored_trip(1, trip_duration_minutes=10.0005),
        stored_trip(2, end_station_id=None),
        stored_trip(3, minutes=0),
        stored_trip(4, trip_duration_minutes=11.0, day_of_week="monday"),
        stored_trip(5, start_station_id="a"),
    )
    violations = load_checks.audit_trips(stored_trips, stations(spark, ["A"], ["B"]))
    assert values(violations, "id", "problem") == [
        (2, "missing_value"),
        (3, "non_positive_duration"),
        (4, "calendar_mismatch"),
        (4, "duration_mismatch"),
        (5, "unknown_station"),
    ]


def test_load_volume_is_compared_with_two_week_median(spark):
    daily_counts = enumerate([4] * 14 + [1, 0, 9, 8], start=2)
    rows = (
        stored_trip(0, created_at=datetime(2024, 7, d))
        for d, n in daily_counts
        for _ in range(n)
    )
    history = load_checks.build_load_history(trips(spark, *rows))
    actual = [
        row[1:]
        for row in values(history, "load_date", "late_trips", "usual_trips", "status")
    ]
    assert actual[:2] == [(0, None, "ok"), (4, None, "ok")]
    assert actual[14:] == [
        (1, 4, "low"),
        (0, 4, "missing"),
        (9, 4, "high"),
        (8, 4, "ok"),
    ]


def test_reconciliation_counts_each_source_row_exactly_once(spark):
    rows = [
        raw_trip(ride_id) for ride_id in (None, "x" * 256, "r1", "new", "new", "other")
    ]
    raw = create_df(
        spark, schemas.RAW_TRIPS, [*rows, raw_trip("new", source_file="b.csv")]
    )
    report = load_checks.build_delivery_reconciliation(
        raw, trips(spark, stored_trip(1))
    )
    assert values(report, *report.columns) == [
        ("a.csv", 6, 1, 1, 1, 1, 2),
        ("b.csv", 1, 0, 0, 1, 0, 0),
    ]


def test_lateness_profile_parses_slash_dates_and_counts_unparseable_rows(spark):
    starts = ["7/9/2024 8:00", "30/06/2024 7:59", "2024-07-11", "soon", None]
    second_batch = [raw_trip(started_at=start, source_file="b.csv") for start in starts]
    raw = create_df(
        spark,
        schemas.RAW_TRIPS,
        [raw_trip(started_at="2024-07-10 08:00"), *second_batch],
    )
    profile = values(
        quality.profile_lateness(raw), "days_late", "trips", "share_within"
    )
    assert profile == [(0, 2, 0.5), (1, 1, 0.75), (11, 1, 1.0), (None, 2, None)]


def test_feature_drift_computes_population_stability_index(spark):
    current = trips(
        spark, *(stored_trip(0, datetime(2024, 7, 1, hour)) for hour in (8, 8, 8, 9))
    )
    baseline = create_df(
        spark, schemas.PROCESSED_RIDES, [ride(hour_of_day=8), ride(hour_of_day=9)]
    )
    drift = dict(values(features.feature_drift(current, baseline), "feature", "psi"))
    expected = {
        "hour_of_day": math.log(3) / 4,
        "distance": 2 * 0.9999 * math.log(10_000),
    }
    assert drift == pytest.approx({"day_of_week": 0, **expected})


def test_forecast_accuracy_excludes_late_forecasts_and_dates_without_actuals(spark):
    def make_forecast(
        station: str, day: int, demand: float, issued_at: datetime
    ) -> dict:
        fields = (None, station, date(2024, 7, day), demand, 1.0, 5.0, "v1", issued_at)
        return dict(zip(schemas.DEMAND_FORECASTS.names, fields))

    prior_day = datetime(2024, 6, 30, 23)
    eligible = [
        make_forecast("A", 1, 1, prior_day),
        make_forecast("quiet", 1, 7, prior_day),
    ]
    excluded = [
        make_forecast("A", 2, 99, prior_day),
        make_forecast("A", 1, 99, datetime(2024, 7, 1)),
    ]
    scores = forecasts.forecast_accuracy(
        create_df(spark, schemas.DEMAND_FORECASTS, eligible + excluded),
        trips(spark, stored_trip(1), stored_trip(2)),
    )
    assert values(scores, *scores.columns) == [("v1", 1, 2, 3, 4, 5, 0.5)]


def test_usage_cube_computes_weighted_avg_duration_and_distinct_routes(spark):
    cube = ridership.usage_cube(
        trips(
            spark,
            stored_trip(1),
            stored_trip(2, minutes=20, end_station_id="C"),
            stored_trip(3, minutes=60, member_casual=None),
        )
    )
    assert cube.count() == 12
    columns = ("rolled_up", "member_casual", "trips", "avg_duration", "routes")
    by_rider_type = values(cube.filter("rolled_up IN (3, 7)"), *columns)
    assert by_rider_type == [
        (3, "member", 2, 15, 2),
        (3, None, 1, 60, 1),
        (7, None, 3, 30, 2),
    ]


def test_name_history_ignores_one_off_misspelling(spark):
    names = {1: ["Old", "Old", "0ld"], 2: ["Old"], 4: ["New"], 5: ["Old"]}
    rows = (
        stored_trip(
            0, datetime(2024, month, 9), start_station_name=name, end_station_id=None
        )
        for month in names
        for name in names[month]
    )
    history = register.build_name_history(trips(spark, *rows))
    assert values(history, "valid_from", "valid_until", "station_name") == [
        (date(2024, 1, 1), date(2024, 4, 1), "Old"),
        (date(2024, 4, 1), date(2024, 5, 1), "New"),
        (date(2024, 5, 1), None, "Old"),
    ]


def test_station_location_check_uses_median_trip_coordinates(spark):
    outliers = stored_trip(2, start_lat=50.0), stored_trip(3, end_lat=0.0, end_lng=0.0)
    registry = stations(
        spark, ["A", "", 43.001, -36.0], ["B", "", 43.04, -36.0], ["C", "", 1.0, 1.0]
    )
    result = register.check_station_locations(
        registry, trips(spark, stored_trip(1), *outliers), 0.2
    )
    assert values(result, "station_id", "offset_km", "is_misplaced") == [
        ("A", pytest.approx(0.111), False),
        ("B", pytest.approx(1.11), True),
        ("C", None, None),
    ]


def test_calibration_reports_actual_duration_range_per_bin(spark):
    pairs = [(5.0, 0.0), (9.0, 10.0), (10.0, 30.0), (None, 1.0), (6.0, None)]
    rows = (
        {"predicted_duration": predicted, "ride_duration": actual}
        for predicted, actual in pairs
    )
    bins = compute_calibration(create_df(spark, schemas.RIDE_PREDICTIONS, rows))
    assert values(bins, *bins.columns) == [(5, 2, 7, 5, 1, 9), (10, 1, 10, 30, 30, 30)]
