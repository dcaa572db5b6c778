"""Tests for approximate aggregations and clustering, using error bounds and invariants."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeline import schemas
from spokeline.functions.missing import NA_TOKENS
from spokeline.jobs.reporting import estimate_distinct_counts
from spokeline.ml.station_types import cluster_stations
from spokeline.operators.sketches import PERCENTILES, find_frequent_routes
from spokeline.plans import deliveries, ridership, stations
from spokeline.sources.dataset import read_table
from tests.comparison import assert_tables_equal
from tests.rows import create_df, raw_trip, records, stored_trip, values

MISSING = {None, *NA_TOKENS}


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    columns = ["trip_duration_minutes", "start_station_id"]
    valid_trips = read_table(spark, data_dir, "bike_trips").dropna(subset=columns)
    durations = defaultdict(list)
    for minutes, station in values(valid_trips, *columns):
        durations[station].append(minutes)
        durations[None].append(minutes)

    rows = records(ridership.approx_duration_percentiles(spark, data_dir))
    assert len(rows) == len(durations)
    for row in rows:
        ordered = durations[row["start_station_id"]]
        assert row["trips"] == len(ordered)
        for name, quantile in PERCENTILES.items():
            assert row[name] in ordered
            assert bisect_left(ordered, row[name]) < math.ceil(
                (quantile + 0.002) * len(ordered)
            )
            assert bisect_right(ordered, row[name]) >= math.floor(
                (quantile - 0.002) * len(ordered)
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    raw = read_table(spark, data_dir, "raw_trips")
    raw_rows = values(raw, "source_file", "ride_id", *schemas.ROUTE_COLUMNS)
    rows = records(deliveries.approx_delivery_distincts(spark, data_dir))
    assert sum(row["total_rows"] for row in rows) == len(raw_rows)
    for row in rows:
        cumulative_trips = [trip for trip in raw_rows if trip[0] <= row["source_file"]]
        file_trips = [
            trip for trip in cumulative_trips if trip[0] == row["source_file"]
        ]
        for suffix, trips in (("", file_trips), ("_so_far", cumulative_trips)):
            rides = {trip[1] for trip in trips} - MISSING
            routes = {trip[2:] for trip in trips if MISSING.isdisjoint(trip[2:])}
            assert row[f"rides{suffix}"] == pytest.approx(len(rides), rel=0.05)
            assert row[f"routes{suffix}"] == pytest.approx(len(routes), rel=0.05)


def test_cumulative_distinct_counts_update_incrementally(spark, tmp_path):
    for name, rides in (("a.csv", "123"), ("b.csv", "344")):
        raw = create_df(
            spark,
            schemas.RAW_TRIPS,
            [raw_trip(ride, source_file=name) for ride in rides],
        )
        report = estimate_distinct_counts(raw, str(tmp_path / "sketches"))
    counts = values(report, "source_file", "rides", "rides_so_far")
    assert counts == [("a.csv", 3, 3), ("b.csv", 2, 4)]


def test_frequent_routes_include_route_at_exact_threshold(spark):
    trips = spark.range(100_000).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'limit' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"
        " AS start_station_id",
        "'B' AS end_station_id",
    )
    actual = values(
        find_frequent_routes(trips),
        "start_station_id",
        "estimated_trips",
        "total_trips",
    )
    assert actual == [("hot", 33_267, 100_000), ("limit", 200, 100_000)]


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    trips = read_table(spark, data_dir, "bike_trips").withColumn(
        "hour", F.hour("started_at")
    )
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for station, hour in trips.select("start_station_id", "hour").dropna().collect():
        hourly_counts[station][hour] += 1
    profiles = {
        station: n / n.sum() for station, n in hourly_counts.items() if n.sum() >= 10
    }

    result = stations.station_usage_clusters(spark, data_dir)
    rows = values(result, "station_id", "cluster_id", "centre_distance")
    assert [station for station, _, _ in rows] == sorted(profiles)
    clusters = list(dict.fromkeys(cluster for _, cluster, _ in rows))
    assert clusters == list(range(min(4, len(rows))))
    centroids = [
        np.mean([profiles[s] for s, c, _ in rows if c == label], axis=0)
        for label in clusters
    ]
    for station, cluster, distance in rows:
        distances = np.linalg.norm(centroids - profiles[station], axis=1)
        assert [distances[cluster], distances.min()] == pytest.approx(
            [distance] * 2, abs=1e-9
        )


def test_clustering_is_independent_of_row_order(spark, sample_data):
    trips = read_table(spark, sample_data, "bike_trips")
    assert_tables_equal(
        cluster_stations(trips.repartition(5)).stations,
        cluster_stations(trips).stations,
    )


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    rows = [
        stored_trip(0, datetime(2024, 7, 1, hour), start_station_id=station)
        for station, hour in (("A", 17), ("B", 8), ("C", 17))
    ]
    clusters = cluster_stations(create_df(spark, schemas.BIKE_TRIPS, rows * 10))
    assert values(clusters.stations, "station_id", "cluster_id") == [
        ("A", 0),
        ("B", 1),
        ("C", 0),
    ]
    assert values(clusters.centres, "cluster_id", "stations") == [(0, 2), (1, 1)]
