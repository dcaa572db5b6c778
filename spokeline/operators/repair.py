"""Imputation of missing trip stations and coordinates from the station register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    rint,
    struct,
    transform,
    when,
)

from spokeline import schemas
from spokeline.functions.geo import KM_PER_DEGREE, planar_km, trip_distance
from spokeline.functions.missing import any_null, is_missing
from spokeline.operators.frames import keep_first_per_key

SIDES = ("start", "end")


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode each trip into two rows, adding each endpoint's ``side``, station and coordinates."""
    endpoints_sql = ", ".join(
        f"struct('{side}' AS side, {side}_station_id AS station_id,"
        f" {side}_station_name AS station_name, {side}_lat AS lat, {side}_lng AS lng)"
        for side in SIDES
    )
    return trips.selectExpr("*", f"inline(array({endpoints_sql}))")


def find_nearest_stations(
    raw: DataFrame, stations: DataFrame, radius_km: float = 0.2
) -> DataFrame:
    """Find the nearest registered station within the radius for each endpoint missing a station.

    Uses a spatial grid with cells as wide as the radius. Each cell lists its own stations and those
    of adjacent cells, so an endpoint joins to one short candidate list and needs no reaggregation.
    """
    # Pad the cell size so that rounding cannot put a match two cells away.
    cell_degrees = radius_km / KM_PER_DEGREE + 1e-9

    def cell_index(column: str) -> Column:
        return rint(col(column) / cell_degrees)

    def explode_neighbor_cells(column: str) -> Column:
        return explode(
            array(cell_index(column) - 1, cell_index(column), cell_index(column) + 1)
        )

    location_columns = ["latitude", "longitude"]
    # Deduplicate stations by location to keep the lists short; only the lowest id can be selected.
    grid = (
        keep_first_per_key(
            stations.dropna(subset=location_columns),
            location_columns,
            [asc("station_id")],
        )
        .withColumn("grid_row", explode_neighbor_cells("latitude"))
        .withColumn("grid_column", explode_neighbor_cells("longitude"))
        .groupBy("grid_row", "grid_column")
        .agg(
            collect_list(struct("station_id", "station_name", *location_columns)).alias(
                "nearby"
            )
        )
    )

    def with_distance(station: Column) -> Column:
        distance = planar_km(
            col("lat"), col("lng"), station["latitude"], station["longitude"]
        )
        return struct(
            distance.alias("distance_km"),
            station["station_id"].alias("station_id"),
            station["station_name"].alias("station_name"),
        )

    return (
        explode_trip_endpoints(raw)
        .filter(is_missing("station_id"))
        .withColumns({"grid_row": cell_index("lat"), "grid_column": cell_index("lng")})
        .join(grid, ["grid_row", "grid_column"], "left")
        .withColumn("nearest", array_min(transform("nearby", with_distance)))
        .withColumn(
            "found", when(col("nearest.distance_km") <= radius_km, col("nearest"))
        )
        .select(
            "ride_id",
            "source_file",
            "side",
            "lat",
            "lng",
            "found.station_id",
            "found.station_name",
            "found.distance_km",
        )
    )


def fill_coordinates(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace null or (0, 0) endpoint coordinates with the station's registered location."""
    located_stations = stations.dropna(subset=["latitude", "longitude"])
    for side in SIDES:
        join_key = f"{side}_station_id"
        lat = f"{side}_lat"
        lng = f"{side}_lng"
        locations = located_stations.select(
            col("station_id").alias(join_key), "latitude", "longitude"
        )
        is_location_missing = any_null(lat, lng) | expr(f"{lat} = 0 AND {lng} = 0")
        source = when(~is_location_missing, "trip").when(
            isnotnull("latitude"), "register"
        )
        filled_columns = {
            lat: when(is_location_missing, col("latitude")).otherwise(col(lat)),
            lng: when(is_location_missing, col("longitude")).otherwise(col(lng)),
            f"{side}_source": source.otherwise("missing"),
        }
        joined = trips.join(locations, join_key, "left")
        trips = joined.withColumns(filled_columns).drop("latitude", "longitude")
    return trips.select(
        "ride_id",
        *schemas.COORDINATE_COLUMNS,
        "start_source",
        "end_source",
        trip_distance().alias("distance"),
    )
