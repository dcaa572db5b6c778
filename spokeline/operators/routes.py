"""Trip aggregations by route (origin-destination pair)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, row_number

from spokeline.functions.measures import (
    RIDER_TYPES,
    mean_duration,
    rider_trips,
    row_count,
)
from spokeline.operators.quantiles import compute_exact_quantiles
from spokeline.schemas import ROUTE_COLUMNS


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return trips with non-null start and end station ids."""
    return trips.dropna(subset=list(ROUTE_COLUMNS))


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Count the ``trips`` on each route."""
    return (
        filter_trips_with_route(trips).groupBy(*ROUTE_COLUMNS).agg(row_count("trips"))
    )


def compute_route_statistics(trips: DataFrame) -> DataFrame:
    """Compute each route's trip counts, mean and median duration, and reverse-route trip count."""
    routes = compute_exact_quantiles(
        filter_trips_with_route(trips),
        ROUTE_COLUMNS,
        "trip_duration_minutes",
        {"median_duration": 0.5},
        also=[row_count("trips"), rider_trips("member"), mean_duration()],
    )
    pair_window = Window.partitionBy(least(*ROUTE_COLUMNS), greatest(*ROUTE_COLUMNS))
    outbound_trips = expr("IF(start_station_id = end_station_id, 0, trips)")
    return routes.withColumn(
        "return_trips", F.sum("trips").over(pair_window) - outbound_trips
    )


def top_destinations(
    trips: DataFrame, stations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each station's top destinations for members and casual riders, excluding round trips."""
    origin_window = Window.partitionBy("start_station_id", "member_casual")
    station_names = stations.selectExpr(
        "station_id AS end_station_id", "station_name AS end_station_name"
    )
    return (
        trips.filter("start_station_id != end_station_id")
        .filter(col("member_casual").isin(*RIDER_TYPES))
        .groupBy(*ROUTE_COLUMNS, "member_casual")
        .agg(row_count("trips"))
        .withColumns(
            {
                "place": row_number().over(
                    origin_window.orderBy(desc("trips"), "end_station_id")
                ),
                "trip_share": col("trips") / F.sum("trips").over(origin_window),
            }
        )
        .filter(col("place") <= top_n)
        .join(station_names, "end_station_id", "left")
        .select(
            "start_station_id",
            "member_casual",
            "place",
            "end_station_id",
            "end_station_name",
            "trips",
            "trip_share",
        )
    )
