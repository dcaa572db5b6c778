"""Compare operators with brute-force results, using thresholds that force large groups to split."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from spokeline import schemas
from spokeline.operators import charts, network, repair, ridership, stations
from spokeline.operators.double_records import double_recorded_trips
from spokeline.operators.predictions import compute_daily_accuracy
from spokeline.operators.quantiles import compute_exact_quantiles
from spokeline.operators.rebalancing import compute_rebalancing_moves
from spokeline.operators.routes import filter_trips_with_route
from spokeline.plans.stations import plan_rebalancing, station_flow_rank
from spokeline.sources.dataset import read_table, read_tables
from tests.rows import create_df, raw_trip, stored_trip, values

NOON = datetime(2024, 7, 1, 12)


def trips(spark, rows):
    return create_df(spark, schemas.BIKE_TRIPS, rows)


def routes(spark, pairs):
    return trips(spark, [dict(zip(schemas.ROUTE_COLUMNS, pair)) for pair in pairs])


def stationary_distribution(edges, damping=0.85) -> dict[str, float]:
    nodes = sorted({station for edge in edges for station in edge})
    index = {node: i for i, node in enumerate(nodes)}
    counts = np.zeros((len(nodes), len(nodes)))
    for start, end in edges:
        counts[index[start], index[end]] += 1
    counts[counts.sum(axis=1) == 0] = 1
    transitions = counts / counts.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def test_quantiles_are_exact_for_groups_exceeding_sketch_size(spark):
    rng = Random(3)
    groups = {
        "smooth": [rng.lognormvariate(2, 1) for _ in range(20_001)],
        "tied": [float(rng.choice([1, 1, 1, 2, 900])) for _ in range(10_000)],
        "two halves": [-5.0] * 3000 + [7.0] * 3000,
        "just over": [rng.random() for _ in range(101)],
        "single": [4.0],
    }
    rows = [{"key": key, "x": x} for key, xs in groups.items() for x in [*xs, None]]
    schema = schemas.build_schema(key=schemas.TEXT, x=schemas.DOUBLE)
    df = create_df(spark, schema, [*rows, {"key": "no values"}]).repartition(5)
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "near": 0.26,
        "median": 0.5,
        "p99": 0.99,
        "most": 1.0,
    }

    result = compute_exact_quantiles(df, ["key"], "x", probabilities, accuracy=100)
    actual = {
        key: quantiles for key, *quantiles in values(result, "key", *probabilities)
    }
    assert actual.pop("no values") == [None] * len(probabilities)
    for key, xs in groups.items():
        assert actual[key] == pytest.approx(
            np.quantile(xs, list(probabilities.values())), rel=1e-12
        )


@pytest.mark.parametrize("tolerance", [0, 5])
def test_duplicate_detection_matches_brute_force_across_blocks(spark, tolerance):
    rng, epoch = Random(5), datetime(1970, 1, 1)
    rows = [
        stored_trip(
            trip_id,
            started_at=epoch
            + timedelta(seconds=rng.choice([0, rng.randint(-40, 40) / 2])),
            ended_at=epoch + timedelta(seconds=rng.randint(600, 620)),
            rideable_type=rng.choice(["classic_bike"] * 5 + ["～", "\U0001f6b2", None]),
        )
        for trip_id in range(400)
    ]
    rows.sort(key=lambda row: (row["started_at"], row["ride_id"]))

    def is_match(a: dict, b: dict) -> bool:
        gaps = (abs(a[name] - b[name]).total_seconds() for name in schemas.TIME_COLUMNS)
        return (
            None is not a["rideable_type"] == b["rideable_type"]
            and max(gaps) <= tolerance
        )

    expected = []
    for i, row in enumerate(rows):
        if earlier_matches := [
            other["ride_id"] for other in rows[:i] if is_match(row, other)
        ]:
            expected.append((row["ride_id"], earlier_matches[0], len(earlier_matches)))

    duplicates = double_recorded_trips(
        trips(spark, rows), tolerance, trips_per_block=15
    )
    assert values(duplicates, "ride_id", "duplicate_of", "earlier_matches") == sorted(
        expected
    )


def test_duplicate_detection_handles_hot_key_without_pairwise_comparison(spark):
    num_copies = 200_000
    skewed_trips = (
        spark.range(1, num_copies + 1)
        .withColumns(
            {name: lit(value) for name, value in stored_trip(0).items() if name != "id"}
        )
        .withColumn("ride_id", col("id").cast("string"))
    )
    duplicates = double_recorded_trips(skewed_trips, trips_per_block=20_000)
    totals = duplicates.agg(
        F.sum("earlier_matches"), collect_set("duplicate_of")
    ).first()
    assert tuple(totals) == (num_copies * (num_copies - 1) // 2, ["1"])


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    edges = values(
        filter_trips_with_route(read_table(spark, data_dir, "bike_trips")),
        *schemas.ROUTE_COLUMNS,
    )
    ranks = station_flow_rank(spark, data_dir)
    expected = stationary_distribution(edges)
    assert dict(values(ranks, "station_id", "score")) == pytest.approx(
        expected, abs=1e-10
    )
    assert sum(values(ranks, "arrivals")) == len(edges)


def test_flow_rank_converges_with_custom_damping_and_tolerance(spark):
    rng = Random(2)
    edges = [(f"s{rng.randrange(8)}", f"s{rng.randrange(12)}") for _ in range(60)]
    ranks = network.flow_rank(routes(spark, edges), 0.5, tolerance=1e-5)
    expected = stationary_distribution(edges, 0.5)
    assert dict(values(ranks, "station_id", "score")) == pytest.approx(
        expected, abs=1e-5
    )


def test_service_zones_handle_long_chains_and_cycles(spark):
    rng = Random(4)
    chain = rng.sample([f"c{i:03d}" for i in range(300)], 300)
    cycle = rng.sample([f"l{i:03d}" for i in range(77)], 77)
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, cycle[0]]),
        ("a tail", cycle[9]),
        ("x", "x"),
    ]
    zones = network.find_service_zones(routes(spark, edges))
    assert set(values(zones, "zone_id", "zone_stations")) == {
        ("c000", 300),
        ("a tail", 78),
    }


def test_nearest_station_matches_brute_force_around_zero_degrees(spark):
    rng = np.random.default_rng(6)
    station_coords = rng.uniform(-0.01, 0.01, (40, 2))
    end_coords = rng.uniform(-0.01, 0.01, (300, 2))
    registry = [
        {"station_id": str(i), "latitude": lat, "longitude": lng}
        for i, (lat, lng) in enumerate(station_coords)
    ]
    unmatched_trips = [
        raw_trip(str(i), end_station_id=None, end_lat=lat, end_lng=lng)
        for i, (lat, lng) in enumerate(end_coords)
    ]
    result = repair.find_nearest_stations(
        create_df(spark, schemas.RAW_TRIPS, unmatched_trips),
        create_df(spark, schemas.BIKE_STATIONS, registry),
    )

    distances_km = 111 * np.linalg.norm(end_coords[:, None] - station_coords, axis=2)
    nearest = [str(row.argmin()) if row.min() <= 0.2 else None for row in distances_km]
    assert dict(values(result, "ride_id", "station_id")) == {
        str(i): station for i, station in enumerate(nearest)
    }


def test_peak_concurrency_uses_half_open_intervals_and_counts_multi_day_rides(spark):
    rows = [
        stored_trip(1, NOON, 60),
        stored_trip(2, NOON + timedelta(hours=1), 35 * 60),
    ]
    peaks = ridership.compute_daily_peak_concurrency(trips(spark, rows))
    assert values(peaks, "trip_date", "active_rides", "peak_rides", "peak_at") == [
        (date(2024, 7, 1), 2, 1, NOON),
        (date(2024, 7, 2), 1, 1, datetime(2024, 7, 2)),
    ]


def test_ride_ending_after_year_9999_counts_on_every_date(spark):
    end = expr("TIMESTAMP '+10000-01-02'")
    peaks = ridership.compute_daily_peak_concurrency(
        trips(spark, [stored_trip(1, NOON)]).withColumn("ended_at", end)
    )
    assert peaks.filter("peak_rides = 1").count() == (date.max - NOON.date()).days + 2


def test_outage_is_open_ended_when_station_stays_inactive(spark):
    def make_round_trip(station: str, hour: int) -> dict:
        start = NOON + timedelta(hours=hour)
        return stored_trip(0, start, start_station_id=station, end_station_id=station)

    rows = [make_round_trip("A", hour) for hour in range(120)] + [
        make_round_trip("B", hour) for hour in range(20)
    ]
    outages = stations.detect_outages(
        trips(spark, [*rows, make_round_trip("seen once", 0)])
    )
    assert values(outages, *outages.columns) == [
        ("B", NOON + timedelta(hours=20), None, pytest.approx(200 * 40 / 282))
    ]


def test_inactivity_is_an_outage_only_while_other_stations_are_active(spark):
    def make_round_trips(station: str, hour: int) -> list[dict]:
        start = NOON + timedelta(hours=hour)
        return [
            stored_trip(0, start, start_station_id=station, end_station_id=station)
        ] * 10

    rows = [row for hour in (0, 1, 2, 3, 4, 20) for row in make_round_trips("A", hour)]
    rows += [row for hour in (0, 4, 20) for row in make_round_trips("B", hour)]
    outages = stations.detect_outages(trips(spark, rows))
    assert values(outages, *outages.columns) == [
        ("B", NOON + timedelta(hours=1), NOON + timedelta(hours=4), pytest.approx(20))
    ]


def test_rebalancing_minimizes_daily_imbalance_without_overcorrecting(spark, data_dir):
    stored_trips, registry = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    geolocated = registry.dropna(subset=["latitude", "longitude"])
    events = (
        stations.station_events(stored_trips)
        .join(geolocated, "station_id")
        .dropna(subset="at")
    )
    net_flow, moved = Counter(), Counter()
    for *key, change in events.selectExpr(
        "string(date(at))", "station_id", "change"
    ).collect():
        net_flow[tuple(key)] += change
    for day, source, target, bikes, _ in plan_rebalancing(spark, data_dir).collect():
        assert net_flow[str(day), source] > 0 > net_flow[str(day), target]
        moved.update({(str(day), source): bikes, (str(day), target): bikes})

    assert all(bikes <= abs(net_flow[key]) for key, bikes in moved.items())
    imbalances = {
        (key[0], net > 0) for key, net in net_flow.items() if abs(net) > moved[key]
    }
    assert not any(
        (day, not is_surplus) in imbalances for day, is_surplus in imbalances
    )


def test_rebalancing_prefers_nearest_stations(spark):
    coords = {
        "A": (1.0, 0.001),
        "a": (1.0, 0.004),
        "B": (2.0, 0.002),
        "b": (2.0, 0.003),
    }
    registry = [
        {"station_id": s, "latitude": y, "longitude": x} for s, (y, x) in coords.items()
    ]
    rides = [("b", "A")] * 2 + [("a", "B")] * 3
    rows = [
        stored_trip(0, start_station_id=start, end_station_id=end)
        for start, end in rides
    ]
    moves = compute_rebalancing_moves(
        trips(spark, rows), create_df(spark, schemas.BIKE_STATIONS, registry)
    )
    actual = values(moves, "from_station_id", "to_station_id", "bikes")
    assert actual == [("A", "a", 2), ("B", "a", 1), ("B", "b", 2)]


def test_rebalancing_equals_brute_force_greedy_matching(spark):
    rng = Random(8)
    coords = {
        f"s{n}": complex(*(rng.uniform(-0.1, 0.1) for _ in "xy")) for n in range(40)
    }
    coords |= {"east": 0.0001j, "west": -0.0001j}
    rides = [rng.sample(sorted(coords)[1:-1], 2) for _ in range(300)] + [
        ("east", "west")
    ]
    net_flow = Counter(end for _, end in rides)
    net_flow.subtract(start for start, _ in rides)
    expected = []
    distances = {(a, b): abs(coords[a] - coords[b]) for a, b in product(coords, coords)}
    for source, target in sorted(distances, key=distances.get):
        if (bikes := min(net_flow[source], -net_flow[target])) > 0:
            net_flow.update({source: -bikes, target: bikes})
            expected.append((source, target, bikes))

    registry = [
        {"station_id": s, "latitude": z.real, "longitude": z.imag}
        for s, z in coords.items()
    ]
    rows = [
        stored_trip(0, start_station_id=start, end_station_id=end)
        for start, end in rides
    ]
    moves = compute_rebalancing_moves(
        trips(spark, rows), create_df(spark, schemas.BIKE_STATIONS, registry)
    )
    assert values(moves, "from_station_id", "to_station_id", "bikes") == sorted(
        expected
    )
    assert ("west", "east", 1) in expected


def test_constant_durations_fall_in_middle_bin_with_empty_density(spark):
    df = trips(spark, [stored_trip(1), stored_trip(2)])
    non_empty_bins = charts.duration_histogram(df).filter("trips > 0")
    assert values(non_empty_bins, "bin", "bin_start", "trips") == [(25, 10.0, 2)]
    assert charts.duration_density(df).isEmpty()


@pytest.mark.parametrize(("hits", "alert"), [(3, False), (2, True)])
def test_accuracy_alert_fires_only_below_threshold(spark, hits, alert):
    def make_predictions(timestamp: datetime, num_accurate: int) -> list[dict]:
        row = {"processing_timestamp": timestamp, "ride_duration": 10.0}
        return [
            row | {"predicted_duration": 15.0 if i < num_accurate else None}
            for i in range(10)
        ]

    # In double precision, 0.75 * 0.4 is slightly greater than 0.3.
    df = create_df(
        spark,
        schemas.RIDE_PREDICTIONS,
        make_predictions(NOON, 4) + make_predictions(NOON + timedelta(1), hits),
    )
    assert values(compute_daily_accuracy(df), "metric_date", "alert")[-1] == (
        date(2024, 7, 2),
        alert,
    )
