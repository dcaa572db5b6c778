"""Tests for loading file-based and database-backed warehouse tables."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from spokeline import schemas
from spokeline.operators.cleaning import clean_trips
from spokeline.plans.warehouse import upsert_corrected_trips
from spokeline.session import using_settings
from spokeline.sources.table import Table
from tests.comparison import get_physical_plan
from tests.rows import (
    create_df,
    raw_trip,
    stored_trip,
    values,
    write_dataset,
)

MAY = datetime(2024, 5, 1, 8)
JUNE = datetime(2024, 6, 1, 8)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def cleaned(spark, *trips):
    return clean_trips(create_df(spark, schemas.RAW_TRIPS, trips))


def collect_rows(table: Table) -> list:
    return values(table.read(), *schemas.BIKE_TRIPS.names)


def test_upsert_result_does_not_rescan_inserted_rides(spark, tmp_path):
    tables = {
        "raw_trips": [raw_trip("r1"), raw_trip("r2")],
        "bike_trips": [stored_trip(1)],
    }
    with using_settings(spark, NO_BROADCAST_CONF):
        merged = upsert_corrected_trips(spark, write_dataset(tmp_path, **tables))
        plan = get_physical_plan(merged)
    assert len(re.findall(r"\(\d+\) SortMergeJoin", plan)) == 1
    assert "GreaterThan(id,1)" in plan and "delivered-" not in plan
    assert values(merged, "ride_id", "action") == [
        ("r1", "unchanged"),
        ("r2", "inserted"),
    ]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_upsert_handles_duplicate_rides_and_null_keys(spark, tmp_path, settings):
    existing = [
        stored_trip(1, MAY),
        stored_trip(2, JUNE, ride_id="r1"),
        stored_trip(3, started_at=None),
        stored_trip(4, id=None),
        stored_trip(5, ride_id=None),
        stored_trip(6),
    ]
    raw = [
        *map(raw_trip, ["r1", "r1", "r3", "r4", "r7", "r7", None]),
        raw_trip("r6", member_casual="m" * 21),
        raw_trip("r7", member_casual=None, source_file="b.csv"),
    ]
    dataset_dir = write_dataset(tmp_path, raw_trips=raw, bike_trips=existing)
    with using_settings(spark, settings):
        merged = upsert_corrected_trips(spark, dataset_dir)
        assert values(merged, "ride_id", "month", "member_casual", "action") == [
            *[("r1", 7, "member", "updated")] * 4,
            ("r3", 7, "member", "updated"),
            ("r4", 7, "member", "unchanged"),
            ("r6", 7, "member", "untouched"),
            ("r7", 7, None, "inserted"),
            (None, 7, "member", "untouched"),
        ]
