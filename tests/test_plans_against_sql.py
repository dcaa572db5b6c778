"""Compare each SQL-expressible plan with its reference query on sample, edge-case and empty data."""

from __future__ import annotations

import inspect
from datetime import date
from functools import partial

import pytest

from spokeline.parallel import run_concurrently
from spokeline.plans import find_plans, ridership, stations, streams, warehouse
from spokeline.sources.dataset import read_table
from tests.comparison import assert_tables_equal, run_sql
from tests.rows import values

PLANS = find_plans()

REFERENCE_SQL = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
} | {"approx_busy_routes": stations.BUSY_ROUTES_SQL}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_plan_matches_reference_sql(spark, sample_data, awkward_data, empty_data, name):
    def assert_matches_sql(dataset_dir: str) -> None:
        # A new session isolates temp views and starts without the library's settings.
        try:
            assert_tables_equal(
                PLANS[name](spark.newSession(), dataset_dir),
                run_sql(REFERENCE_SQL[name], dataset_dir),
            )
        except Exception as exc:
            exc.add_note(f"Dataset: {dataset_dir}")
            raise

    dataset_dirs = (sample_data, awkward_data, empty_data)
    run_concurrently(
        spark,
        *(partial(assert_matches_sql, dataset_dir) for dataset_dir in dataset_dirs),
    )


@pytest.mark.parametrize(
    ("load", "sql"),
    [
        (warehouse.load_newest_file, warehouse.TRIPS_AFTER_NEWEST_FILE_SQL),
        (warehouse.load_new_trips, warehouse.TRIPS_AFTER_FULL_LOAD_SQL),
    ],
    ids=["load_newest_file", "load_new_trips"],
)
def test_load_matches_reference_sql_and_assigns_unique_ids(spark, data_dir, load, sql):
    table = load(spark, data_dir)
    assert_tables_equal(table.drop("id"), run_sql(sql, data_dir))

    ids_before = dict(
        values(read_table(spark, data_dir, "bike_trips"), "ride_id", "id")
    )
    ids_after = dict(values(table, "ride_id", "id"))
    max_id = max(ids_before.values(), default=0)
    assert ids_before.items() <= ids_after.items()
    assert len(set(ids_after.values())) == len(ids_after)
    assert all(
        ids_after[ride_id] > max_id for ride_id in ids_after.keys() - ids_before.keys()
    )


def test_station_view_matches_reference_sql_and_has_update_timestamps(spark, data_dir):
    view = streams.stream_station_predictions(spark, data_dir)
    assert_tables_equal(
        view.drop("last_update"), run_sql(streams.STATION_TOTALS_SQL, data_dir)
    )
    assert None not in values(view, "last_update")


def test_shared_predictions_match_reference_sql(spark, data_dir):
    table = streams.score_into_shared_table(spark, data_dir).drop(
        "processing_timestamp"
    )
    assert_tables_equal(table, run_sql(streams.SHARED_PREDICTIONS_SQL, data_dir))


def test_daily_peaks_match_reference_sql_up_to_horizon(spark, data_dir):
    peaks = ridership.peak_concurrent_rides(spark, data_dir, horizon=date(2099, 12, 31))
    assert_tables_equal(
        peaks, run_sql(ridership.DAILY_PEAKS_THROUGH_2099_SQL, data_dir)
    )
