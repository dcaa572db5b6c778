"""Tests for demand, flow and availability forecasts, evaluated on held-out days."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, time, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import date_trunc, mode, to_date, year

from spokeline import schemas
from spokeline.jobs import forecasting
from spokeline.ml import hourly_flow
from spokeline.ml.demand import DemandHistory, DemandModel
from spokeline.plans import forecasts
from spokeline.sources.dataset import read_table, read_tables
from tests.comparison import assert_tables_equal
from tests.rows import create_df, records, stored_trip, values

MONDAY = date(2024, 7, 29)


def count_hourly_events(
    spark, data_dir: str, station_col: str, time_col: str
) -> Counter:
    trips = read_table(spark, data_dir, "bike_trips").filter(year(time_col) < 9999)
    return Counter(
        values(
            trips.withColumn(time_col, date_trunc("hour", time_col)),
            station_col,
            time_col,
        )
    )


def count_daily_departures(spark, data_dir: str) -> Counter:
    hourly_counts = count_hourly_events(
        spark, data_dir, "start_station_id", "started_at"
    )
    return Counter((station, hour.date()) for station, hour in hourly_counts.elements())


def root_mean_square(errors) -> float:
    return math.sqrt(fmean(error * error for error in errors))


def has_ordered_bounds(row: dict) -> bool:
    lower = row["confidence_lower"]
    upper = row["confidence_upper"]
    return 0 <= lower <= row["predicted_demand"] <= upper < math.inf


def morning_trips(spark, daily_counts: list[int]):
    """Create 08:00 trips from A to B with the given daily counts, ending the day before ``MONDAY``."""
    days = enumerate(daily_counts, start=-len(daily_counts))
    starts = (
        (datetime.combine(MONDAY + timedelta(day), time(8)), count)
        for day, count in days
    )
    rows = (row for start, count in starts for row in [stored_trip(0, start)] * count)
    return create_df(spark, schemas.BIKE_TRIPS, rows)


@pytest.fixture(scope="module")
def commute(spark):
    """Return 28 days of four 08:00 trips from A to B, and a registry of stations A, B and C."""
    starts = [datetime(2024, 7, day, 8) for day in range(1, 29) for _ in range(4)]
    trips = [stored_trip(trip_id, start) for trip_id, start in enumerate(starts)]
    registry = [
        {"station_id": s, "capacity": c} for s, c in (("A", 10), ("B", 10), ("C", None))
    ]
    return create_df(spark, schemas.BIKE_TRIPS, trips), create_df(
        spark, schemas.BIKE_STATIONS, registry
    )


def test_backtest_meets_interval_coverage_and_baseline_rmse_thresholds(
    spark, sample_data
):
    demand = count_daily_departures(spark, sample_data)
    rows = records(forecasts.backtest_demand_forecast(spark, sample_data))

    def predict_baseline(row: dict) -> float:
        days = (row["cutoff_date"] - timedelta(lag) for lag in range(28))
        return fmean(demand[row["station_id"], day] for day in days)

    assert len(rows) == 21 * read_table(spark, sample_data, "bike_stations").count()
    assert all(map(has_ordered_bounds, rows))
    assert all(
        r["actual_demand"] == demand[r["station_id"], r["forecast_date"]] for r in rows
    )
    covered = [
        r["confidence_lower"] <= r["actual_demand"] <= r["confidence_upper"]
        for r in rows
    ]
    assert fmean(covered) >= 0.9
    rmse = root_mean_square(
        row["predicted_demand"] - row["actual_demand"] for row in rows
    )
    assert rmse <= 1.1 * root_mean_square(
        predict_baseline(row) - row["actual_demand"] for row in rows
    )


def test_backtest_has_no_data_leakage_and_writes_scores(spark, sample_data, tmp_path):
    trips, stations = read_tables(spark, sample_data, "bike_trips", "bike_stations")
    cutoff = hourly_flow.last_start_date(trips) - timedelta(7)
    last_week_doubled = trips.union(trips.filter(to_date("started_at") > cutoff))

    baseline = forecasting.backtest(trips, stations, str(tmp_path / "plain"), weeks=1)
    doubled = forecasting.backtest(
        last_week_doubled, stations, str(tmp_path / "doubled"), weeks=1
    )
    assert_tables_equal(doubled.drop("actual_demand"), baseline.drop("actual_demand"))
    assert values(
        spark.read.parquet(str(tmp_path / "plain" / "scores")), "cutoff_date"
    ) == [cutoff]


def test_weekly_forecast_covers_all_stations_with_plausible_total(spark, sample_data):
    demand = count_daily_departures(spark, sample_data)
    last_date = max(day for _, day in demand)
    stations = values(read_table(spark, sample_data, "bike_stations"), "station_id")
    rows = records(forecasts.forecast_station_demand(spark, sample_data))

    expected = [
        (station, last_date + timedelta(horizon))
        for station in stations
        for horizon in range(1, 8)
    ]
    assert sorted((row["station_id"], row["forecast_date"]) for row in rows) == expected
    assert all(map(has_ordered_bounds, rows))
    assert len({row["forecast_id"] for row in rows}) == len(rows)
    assert {row["created_at"] for row in rows} == {
        datetime.combine(last_date + timedelta(1), time())
    }
    weekly_mean = (
        sum(demand[s, last_date - timedelta(d)] for s in stations for d in range(28))
        / 4
    )
    assert (
        0.7 * weekly_mean
        <= sum(row["predicted_demand"] for row in rows)
        <= 1.4 * weekly_mean
    )


def test_rerun_overwrites_same_version_and_preserves_earlier_forecasts(
    spark, commute, tmp_path
):
    trips, stations = commute
    table = forecasting.issued_forecasts_table(spark, str(tmp_path / "forecasts"))
    for history in (trips.filter("day(started_at) < 28"), trips, trips):
        issued = forecasting.forecast_next_week(
            history, stations, table, str(tmp_path / "models")
        )

    versions = Counter(values(table.read(), "model_version"))
    assert versions == {"demand-2024-07-27": 21, "demand-2024-07-28": 21}
    assert set(values(issued, "station_id", "predicted_demand")) == {
        ("A", 4),
        ("B", 0),
        ("C", 0),
    }
    saved_model = DemandModel.load(
        spark, str(tmp_path / "models" / "demand-2024-07-28")
    )
    assert saved_model == DemandModel.fit(DemandHistory.of(trips).before(week=1))


def test_learns_weekly_seasonality_from_short_history(spark, commute, tmp_path):
    trips = morning_trips(spark, [10, 10, 10, 10, 10, 1, 1] * 7)
    rows = records(
        forecasting.backtest(trips, commute[1], str(tmp_path / "test"), weeks=1)
    )
    assert all(abs(row["predicted_demand"] - row["actual_demand"]) < 1 for row in rows)


def test_model_fit_includes_four_year_old_history(spark):
    def fit_weights(initial_pattern: list[int]) -> tuple[float, ...]:
        history = DemandHistory.of(
            morning_trips(spark, initial_pattern * 20 + [2] * 7 * 220)
        )
        return DemandModel.fit(history.before(week=1)).weights

    assert sum(fit_weights([9, 9, 9, 9, 9, 1, 1])) > sum(fit_weights([2] * 7)) + 0.5


def test_forecasts_fully_adapt_to_level_shift(spark, commute, tmp_path):
    trips = morning_trips(spark, [2] * 300 + [120] * 60)
    stations = commute[1]
    hourly = hourly_flow.forecast_hourly_flow(trips, stations, MONDAY)
    assert values(hourly, "predicted_departures")[-2:] == [0, 120]
    daily = forecasting.backtest(trips, stations, str(tmp_path / "test"), weeks=1)
    assert values(daily, "predicted_demand")[-7:] == pytest.approx([120] * 7)


@pytest.mark.parametrize(
    "plan", [forecasts.forecast_station_demand, forecasts.backtest_demand_forecast]
)
def test_demand_forecasts_handle_edge_cases_and_empty_input(
    spark, awkward_data, empty_data, plan
):
    rows = records(plan(spark, awkward_data))
    assert rows and all(map(has_ordered_bounds, rows))
    assert plan(spark, empty_data).isEmpty()


def test_hourly_flow_rmse_is_within_tolerance_of_moving_average_baseline(
    spark, sample_data
):
    rows = records(forecasts.forecast_hourly_station_flow(spark, sample_data))
    assert len(rows) == 24 * read_table(spark, sample_data, "bike_stations").count()
    keys = [(row["station_id"], row["hour_start"]) for row in rows]

    for direction, station_col, time_col in (
        ("departures", "start_station_id", "started_at"),
        ("arrivals", "end_station_id", "ended_at"),
    ):
        events = count_hourly_events(spark, sample_data, station_col, time_col)
        assert [row[f"actual_{direction}"] for row in rows] == [
            events[key] for key in keys
        ]
        errors = (
            row[f"predicted_{direction}"] - events[key] for row, key in zip(rows, keys)
        )
        baseline_errors = (
            fmean(events[s, hour - timedelta(d)] for d in range(1, 29))
            - events[s, hour]
            for s, hour in keys
        )
        assert root_mean_square(errors) <= 1.1 * root_mean_square(baseline_errors)


def test_hourly_flow_forecast_has_no_data_leakage(spark, awkward_data):
    trips, stations = read_tables(spark, awkward_data, "bike_trips", "bike_stations")
    day = date(2024, 2, 23)
    future_trips = trips.filter(
        (to_date("started_at") >= day) & (to_date("ended_at") >= day)
    )
    actual_cols = ("actual_departures", "actual_arrivals")
    assert_tables_equal(
        hourly_flow.forecast_hourly_flow(trips.union(future_trips), stations, day).drop(
            *actual_cols
        ),
        hourly_flow.forecast_hourly_flow(trips, stations, day).drop(*actual_cols),
    )


def test_forecasts_are_robust_to_historical_outlier(spark, sample_data, tmp_path):
    trips, stations = read_tables(spark, sample_data, "bike_trips", "bike_stations")
    last_date = hourly_flow.last_start_date(trips)
    start = datetime.combine(last_date - timedelta(weeks=6), time(12))
    busiest_station = trips.agg(mode("start_station_id")).first()[0]
    spike = create_df(
        spark,
        trips.schema,
        [stored_trip(0, start, start_station_id=busiest_station)] * 4000,
    )

    def forecast_peaks(history, subdir: str) -> list[float]:
        hourly = hourly_flow.forecast_hourly_flow(history, stations, last_date)
        daily = forecasting.backtest(history, stations, str(tmp_path / subdir), weeks=1)
        return [
            values(hourly, "predicted_departures")[-1],
            values(daily, "predicted_demand")[-1],
        ]

    assert forecast_peaks(trips.union(spike), "wild") == pytest.approx(
        forecast_peaks(trips, "calm"), abs=3
    )


def test_predicted_stock_is_clamped_between_zero_and_capacity(spark, commute):
    stock = spark.createDataFrame(
        [("A", 3.0), ("B", 8.0), ("C", 1.0)], ["station_id", "bikes"]
    )
    forecast = hourly_flow.forecast_availability(*commute, MONDAY, stock)

    def get_availability(hour: int) -> list:
        rows = forecast.filter(F.hour("hour_start") == hour)
        return values(rows, "station_id", "predicted_bikes", "outlook")

    assert get_availability(7) == [
        ("A", 3, "ok"),
        ("B", 8, "ok"),
        ("C", None, "unknown"),
    ]
    assert get_availability(8) == [
        ("A", 0, "empty"),
        ("B", 10, "full"),
        ("C", None, "unknown"),
    ]


def test_opening_stock_is_estimated_from_previous_day(commute):
    stock = hourly_flow.estimate_opening_stock(*commute, MONDAY)
    assert values(stock, "station_id", "bikes") == [("A", 3), ("B", 7), ("C", None)]


def test_availability_forecast_covers_all_station_hours(spark, data_dir):
    rows = records(forecasts.forecast_bike_availability(spark, data_dir))
    assert len(rows) == 24 * read_table(spark, data_dir, "bike_stations").count()
    for row in rows:
        if (row["capacity"] or 0) > 0:
            assert 0 <= row["predicted_bikes"] <= row["capacity"]
        else:
            assert row["outlook"] == "unknown"
