"""Distances between coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, sqrt

KM_PER_DEGREE = 111


def planar_km(
    from_lat: Column, from_lng: Column, to_lat: Column, to_lng: Column
) -> Column:
    """Return the planar Euclidean distance in kilometres, or null if any coordinate is null.

    There is no correction for latitude, because saved duration models were fitted without one.
    """
    delta_lat = to_lat - from_lat
    delta_lng = to_lng - from_lng
    return sqrt(delta_lat * delta_lat + delta_lng * delta_lng) * KM_PER_DEGREE


def trip_distance() -> Column:
    """Return the distance in kilometres between a trip's start and end coordinates."""
    return planar_km(col("start_lat"), col("start_lng"), col("end_lat"), col("end_lng"))
