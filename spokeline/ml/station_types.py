"""Clustering of stations by their hourly departure profiles."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, row_number

from spokeline.functions.measures import row_count
from spokeline.scratch import materialize

_SEEDS = range(42, 52)
_MAX_ITERATIONS = 500
_STATIONS_PER_TASK = 100_000


class StationTypes(NamedTuple):
    """Each station's cluster and distance to its centroid, plus the centroids in ``centres``."""

    stations: DataFrame
    centres: DataFrame


def hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute the ``profile`` of 24 hourly trip shares for stations with at least ``min_trips``."""
    shares = ", ".join(
        f"sum(IF(hour = {hour}, trips, 0)) / sum(trips)" for hour in range(24)
    )
    return (
        trips.dropna(subset=["start_station_id", "started_at"])
        .groupBy(
            col("start_station_id").alias("station_id"),
            F.hour("started_at").alias("hour"),
        )
        .agg(row_count("trips"))
        .groupBy("station_id")
        .agg(expr(f"array({shares}) AS profile"), F.sum("trips").alias("trips"))
        .filter(col("trips") >= min_trips)
    )


def cluster_stations(trips: DataFrame, k: int = 4, min_trips: int = 10) -> StationTypes:
    """Cluster stations with k-means. Clusters are numbered in order of their lowest station ID."""
    assignments = _assign_clusters(
        materialize(hourly_profiles(trips, min_trips), "station-profiles"), k
    )
    centroids = assignments.groupBy("label").agg(
        F.min("station_id").alias("first_station"),
        row_count("stations"),
        expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))}) AS centre"
        ),
    )
    cluster_id = row_number().over(Window.orderBy("first_station")) - 1
    centroids = materialize(
        centroids.withColumn("cluster_id", cluster_id), "station-centres"
    )
    distance = expr(
        "sqrt(aggregate(zip_with(profile, centre, (p, c) -> p - c), 0D, (s, d) -> s + d * d))"
    )
    return StationTypes(
        assignments.join(centroids, "label").select(
            "station_id", "trips", "cluster_id", distance.alias("centre_distance")
        ),
        centroids.select("cluster_id", "stations", "centre"),
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Add a cluster ``label`` from a converged k-means fit with no empty clusters."""
    n_stations, n_distinct = profiles.agg(
        row_count("stations"), count_distinct("profile")
    ).first()
    k = min(k, n_distinct)
    if k < 2:
        return profiles.withColumn("label", lit(0))
    # K-means initialisation depends on row order, so partition and sort deterministically.
    features_df = (
        profiles.repartition(n_stations // _STATIONS_PER_TASK + 1, "station_id")
        .sortWithinPartitions("station_id")
        .withColumn("features", array_to_vector(col("profile")))
    )
    kmeans = KMeans(k=k, tol=0.0, maxIter=_MAX_ITERATIONS, predictionCol="label")
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df)
    raise RuntimeError(f"No seed gave {k} clusters that all have stations.")
