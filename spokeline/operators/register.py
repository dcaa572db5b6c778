"""Reconciliation of the station register with the station data reported in trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    trunc,
    when,
)

from spokeline.functions.geo import planar_km
from spokeline.functions.missing import is_missing
from spokeline.functions.times import time_literal
from spokeline.operators.frames import keep_first_per_key
from spokeline.operators.quantiles import compute_exact_quantiles
from spokeline.operators.repair import explode_trip_endpoints

_COORDINATE_AXES = ["lat", "lng"]


def compute_median_locations(endpoints: DataFrame) -> DataFrame:
    """Compute each station's median coordinates as ``reported_lat`` and ``reported_lng``."""
    coordinates = endpoints.unpivot("station_id", _COORDINATE_AXES, "axis", "degrees")
    medians = compute_exact_quantiles(
        coordinates, ["station_id", "axis"], "degrees", {"median": 0.5}
    )
    return medians.groupBy("station_id").agg(
        *(
            expr(f"max(IF(axis = '{axis}', median, NULL)) AS reported_{axis}")
            for axis in _COORDINATE_AXES
        )
    )


def merge_station_updates(
    stations: DataFrame, raw: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the register with stations upserted from raw trips and the ``action`` for each.

    Each station gets its most frequent name in the latest file that contains it. New stations are
    inserted with the median of their reported coordinates.
    """
    endpoints = explode_trip_endpoints(raw).filter(
        ~is_missing("station_id") & ~is_missing("station_name")
    )
    current_names = keep_first_per_key(
        endpoints.groupBy("station_id", "source_file", "station_name").count(),
        ["station_id"],
        [desc("source_file"), desc("count"), asc("station_name")],
    ).selectExpr("station_id", "station_name AS current_name")
    new_locations = compute_median_locations(
        endpoints.join(stations, "station_id", "left_anti")
    )

    is_new = isnull("is_listed")
    is_changed = expr(
        "current_name IS NOT NULL AND current_name IS DISTINCT FROM station_name"
    )
    action = when(is_new, "inserted").when(is_changed, "updated").otherwise("unchanged")
    run_timestamp = time_literal(run_time)
    return (
        stations.withColumn("is_listed", lit(True))
        .join(current_names, "station_id", "full")
        .join(new_locations, "station_id", "left")
        .select(
            "station_id",
            coalesce("current_name", "station_name").alias("station_name"),
            coalesce("latitude", "reported_lat").alias("latitude"),
            coalesce("longitude", "reported_lng").alias("longitude"),
            "capacity",
            when(is_new, run_timestamp)
            .otherwise(col("created_at"))
            .alias("created_at"),
            when(is_changed, run_timestamp)
            .otherwise(col("updated_at"))
            .alias("updated_at"),
            action.alias("action"),
        )
    )


def check_station_locations(
    stations: DataFrame, trips: DataFrame, tolerance_km: float
) -> DataFrame:
    """Compute each registered station's distance from its median location reported in trips.

    Endpoints with null or (0, 0) coordinates are ignored. ``is_misplaced`` is null if either the
    registered or the reported location is missing.
    """
    valid_endpoints = (
        explode_trip_endpoints(trips)
        .dropna(subset=["station_id", *_COORDINATE_AXES])
        .filter("lat != 0 OR lng != 0")
    )
    location_columns = ["latitude", "longitude", "reported_lat", "reported_lng"]
    return (
        stations.join(compute_median_locations(valid_endpoints), "station_id", "left")
        .select(
            "station_id",
            *location_columns,
            planar_km(*map(col, location_columns)).alias("offset_km"),
        )
        .withColumn("is_misplaced", col("offset_km") > tolerance_km)
    )


def build_name_history(trips: DataFrame) -> DataFrame:
    """Build a monthly SCD Type 2 history of station names.

    ``valid_from`` is inclusive; ``valid_until`` is exclusive and null for the current name. Each
    month uses its most frequent name, which filters out occasional misspellings.
    """
    name_counts = (
        explode_trip_endpoints(trips)
        .dropna(subset=["station_id", "station_name", "started_at"])
        .groupBy(
            "station_id",
            "station_name",
            trunc("started_at", "month").alias("valid_from"),
        )
        .count()
    )
    frequency_order = [desc("count"), asc("station_name")]
    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    return (
        keep_first_per_key(name_counts, ["station_id", "valid_from"], frequency_order)
        .withColumn("previous_name", lag("station_name").over(station_window))
        .filter("station_name IS DISTINCT FROM previous_name")
        .withColumn("valid_until", lead("valid_from").over(station_window))
        .drop("count", "previous_name")
    )
