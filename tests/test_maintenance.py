"""Tests that table maintenance jobs are incremental and idempotent."""

from __future__ import annotations

from datetime import date, datetime
from itertools import permutations

import pytest

from spokeline import schemas
from spokeline.jobs import maintenance
from spokeline.sources.parquet_table import ParquetTable
from tests.rows import LOAD_TIME, data_files, create_df, raw_trip, stored_trip, values

FEBRUARY = datetime(2024, 2, 10, 8)
MARCH = datetime(2024, 3, 10, 8)


def trips(spark, *rows):
    return create_df(spark, schemas.BIKE_TRIPS, rows)


def test_summary_refresh_counts_late_trip_once_and_preserves_other_partitions(
    spark, tmp_path
):
    summary = maintenance.StationDaySummary(spark, str(tmp_path / "summary"))
    summary.refresh(
        trips(spark, stored_trip(1, FEBRUARY), stored_trip(2, MARCH)), "first"
    )
    march_files = data_files(tmp_path / "summary" / "period=2024-03")
    for _ in range(2):
        summary.refresh(trips(spark, stored_trip(3, FEBRUARY, minutes=30)), "late")

    assert values(
        summary.report("late"), "trip_date", "trips", "avg_duration", "action"
    ) == [
        (FEBRUARY.date(), 2, 20.0, "updated"),
        (MARCH.date(), 1, 10.0, "unchanged"),
    ]
    assert data_files(tmp_path / "summary" / "period=2024-03") == march_files


def test_station_registry_upsert_is_idempotent(spark, tmp_path):
    registry = ParquetTable(spark, str(tmp_path / "stations"), schemas.BIKE_STATIONS)
    registry.append(
        create_df(spark, registry.schema, [{"station_id": "A", "station_name": "Old"}])
    )
    raw = create_df(
        spark, schemas.RAW_TRIPS, [raw_trip(end_lat=43.0), raw_trip(end_lat=44.0)]
    )

    first_run = maintenance.upsert_station_registry(registry, raw, LOAD_TIME)
    second_run = maintenance.upsert_station_registry(
        registry, raw, datetime(2026, 1, 1)
    )

    assert values(first_run, "station_id", "action") == [
        ("A", "updated"),
        ("B", "inserted"),
    ]
    assert set(values(second_run, "action")) == {"unchanged"}
    assert values(registry.read(), "station_name", "latitude", "updated_at") == [
        ("Alder Square", None, LOAD_TIME),
        ("Birch Lane", 43.5, LOAD_TIME),
    ]


def test_older_forecast_never_replaces_a_newer_one(spark, tmp_path):
    common = {
        "station_id": "A",
        "forecast_date": date(2024, 4, 1),
        "predicted_demand": 1.0,
    }
    older = common | {"forecast_id": "z", "created_at": FEBRUARY}
    newer = common | {"forecast_id": "a", "created_at": MARCH}
    for i, runs in enumerate(permutations([older, newer])):
        table = maintenance.current_forecasts_table(
            spark, str(tmp_path / f"current{i}")
        )
        for forecast in runs:
            maintenance.publish_forecasts(
                table, create_df(spark, table.schema, [forecast])
            )
        assert values(table.read(), "forecast_id") == ["a"]
