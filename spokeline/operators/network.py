"""Graph algorithms on the station network, with stations as vertices and routes as edges.

Trips are aggregated to routes once. The algorithms iterate over the routes and checkpoint to
scratch storage, which truncates lineage and limits recomputation after an executor failure to the
work since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sign

from spokeline.operators.frames import WriteMetrics
from spokeline.operators.routes import count_trips_by_route
from spokeline.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 8


def flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank of each station, with routes weighted by trip count.

    One random walk starts at each station and continues after each visit with probability
    ``damping``. The scores are the expected visit counts, normalized to sum to 1; ``tolerance``
    bounds their total error.

    Each iteration joins the visits to the routes and sums them by destination. At each checkpoint
    the visits are rescaled so that as many walks end as start, which greatly speeds up convergence.
    """
    routes = materialize(count_trips_by_route(trips), "routes")
    endpoints = routes.selectExpr(
        "stack(2, start_station_id, trips, 0L, end_station_id, 0L, trips) AS (station_id, out, in)"
    )
    stations = materialize(
        endpoints.groupBy("station_id").agg(
            F.sum("out").alias("out"), F.sum("in").alias("arrivals")
        ),
        "stations",
    )
    transitions = routes.join(
        stations, col("start_station_id") == col("station_id")
    ).select(
        "station_id",
        "end_station_id",
        (damping * col("trips") / col("out")).alias("chance"),
    )
    # Zero-weight self-loops keep stations without arrivals in every iteration.
    edges = materialize(
        transitions.union(stations.selectExpr("station_id", "station_id", "0D")),
        "links",
    )

    # Each iteration shrinks the error by at least the damping factor, so the delta bounds the error.
    convergence_threshold = (
        tolerance * (max(damping, 0.5) ** -_ITERATIONS_PER_CHECKPOINT - 1) / 2
    )
    state = stations.withColumn("visits", lit(1 / (1 - damping)))
    while True:
        visits = state.select("station_id", "visits")
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            visits = (
                edges.join(visits, "station_id")
                .groupBy(col("end_station_id").alias("station_id"))
                .agg(expr("1 + sum(visits * chance) AS visits"))
            )
        metrics = WriteMetrics(
            visits=F.sum("visits"),
            leaving=F.sum(col("visits") * (1 - damping * sign("out"))),
            change=expr("sum(abs(visits - earlier))"),
        )
        next_state = state.withColumnRenamed("visits", "earlier").join(
            visits, "station_id"
        )
        state = materialize(metrics.watch(next_state), "flow-rank").drop("earlier")
        if (
            not metrics.rows
            or metrics["change"] <= convergence_threshold * metrics["visits"]
        ):
            score = col("visits") / metrics["visits"]
            return state.select("station_id", "arrivals", score.alias("score"))
        state = state.withColumn(
            "visits", col("visits") * (metrics.rows / metrics["leaving"])
        )


def find_service_zones(trips: DataFrame) -> DataFrame:
    """Link each station to its main destination and label the connected components as zones.

    Following main destinations always ends in a cycle or a sink (a station without departures),
    and each zone has exactly one of these. Every station tracks a pointer along that path and the
    minimum id on the way to it. Pointer jumping doubles the distance covered in each step, so even
    a chain through all stations takes a logarithmic number of steps.
    """
    candidates = count_trips_by_route(
        trips.filter("start_station_id != end_station_id")
    ).selectExpr(
        """stack(2,
            start_station_id, struct(-trips AS rank, end_station_id AS destination),
            end_station_id, NULL
        ) AS (station_id, choice)"""
    )
    paths = materialize(
        candidates.groupBy("station_id")
        .agg(F.min("choice")["destination"].alias("main_destination"))
        .withColumn("ahead", coalesce("main_destination", "station_id"))
        .withColumn("smallest", col("station_id")),
        "zone-paths",
    )
    while True:
        paths = materialize(
            _jump_pointers(_jump_pointers(_jump_pointers(paths))), "zone-paths"
        )
        # Each label (`mark`) is a station in the same zone, so stop once labels match on every edge.
        labels = paths.selectExpr("station_id AS main_destination", "mark AS next_mark")
        if paths.join(labels, "main_destination").filter("mark != next_mark").isEmpty():
            break
    zones = paths.groupBy("mark").agg(
        F.min("station_id").alias("zone_id"), count("station_id").alias("zone_stations")
    )
    return paths.join(zones, "mark").select(
        "station_id", "main_destination", "zone_id", "zone_stations"
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Run one pointer-jumping step. ``mark`` is the minimum id on the added path segment."""
    successors = paths.selectExpr(
        "station_id AS ahead", "ahead AS beyond", "smallest AS mark"
    )
    return (
        paths.drop("mark")
        .join(successors, "ahead")
        .selectExpr(
            "station_id",
            "main_destination",
            "beyond AS ahead",
            "least(smallest, mark) AS smallest",
            "mark",
        )
    )
