"""Approximate aggregations in bounded memory for low-latency dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from spokeline.functions.measures import row_count
from spokeline.functions.missing import is_missing, na_to_null
from spokeline.operators.routes import filter_trips_with_route
from spokeline.schemas import ROUTE_COLUMNS

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 14 registers take 8 KB and give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def estimate_duration_percentiles(trips: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate duration percentiles per start station, plus an overall row with a null id.

    The relative rank error within each group is at most 1 / ``accuracy``.
    """
    estimates = percentile_approx(
        "trip_duration_minutes", list(PERCENTILES.values()), accuracy
    )
    return (
        trips.dropna(subset=["start_station_id", "trip_duration_minutes"])
        .rollup("start_station_id")
        .agg(
            row_count("trips"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def build_delivery_sketches(raw: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of rides and routes for each source file."""
    has_route = ~is_missing("start_station_id") & ~is_missing("end_station_id")
    route_hash = when(has_route, xxhash64(*ROUTE_COLUMNS))
    return raw.groupBy("source_file").agg(
        row_count("total_rows"),
        hll_sketch_agg(na_to_null("ride_id"), _HLL_LG_CONFIG_K).alias("rides_sketch"),
        hll_sketch_agg(route_hash, _HLL_LG_CONFIG_K).alias("routes_sketch"),
    )


def estimate_running_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-file and cumulative distinct ride and route counts using only the sketches."""
    # An unpartitioned window is safe because there is only one 16 KB row per file.
    cumulative_window = Window.orderBy("source_file").rowsBetween(
        Window.unboundedPreceding, 0
    )
    metric_names = ("rides", "routes")
    merged = {
        name: hll_union_agg(f"{name}_sketch").over(cumulative_window)
        for name in metric_names
    }
    return sketches.select(
        "source_file",
        "total_rows",
        *(hll_sketch_estimate(f"{name}_sketch").alias(name) for name in metric_names),
        *(
            hll_sketch_estimate(merged[name]).alias(f"{name}_so_far")
            for name in metric_names
        ),
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips with a route.

    A frequent-items summary of about 2 / ``min_share`` counters finds all candidate routes. A second
    pass computes exact counts for the candidates and groups all other trips into one row.
    """
    keyed_trips = filter_trips_with_route(trips).withColumn(
        "route", xxhash64(*ROUTE_COLUMNS)
    )
    candidates = keyed_trips.stat.freqItems(["route"], min_share / 2).first()[0]
    is_candidate = expr(
        f"route IN ({', '.join(f'{key}L' for key in candidates) or 'NULL'})"
    )
    return (
        keyed_trips.groupBy(
            *(when(is_candidate, col(name)).alias(name) for name in ROUTE_COLUMNS)
        )
        .agg(row_count("estimated_trips"))
        .withColumn("total_trips", F.sum("estimated_trips").over(Window.partitionBy()))
        .filter(isnotnull("start_station_id"))
        .filter(col("estimated_trips") / col("total_trips") >= min_share)
    )
