"""Reporting jobs that write multiple tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit

from spokeline.operators import charts
from spokeline.operators.sketches import (
    build_delivery_sketches,
    estimate_running_distinct_counts,
)
from spokeline.parallel import run_concurrently
from spokeline.scratch import materialize, scratch_scope
from spokeline.sources.parquet_table import BY_DELIVERY, ParquetTable, publish

# Grouping columns for each trip count chart.
COUNT_CHARTS = {
    "hour": ["hour"],
    "rider_type": ["member_casual"],
    "weekday_hour": ["day_of_week", "hour"],
}


def write_exploration(cleaned_df: DataFrame, folder: str) -> DataFrame:
    """Write one table per chart and return the union of their non-empty buckets.

    The ``duration`` table holds the histogram bin edges and ``duration_density`` the density curve.
    """
    spark = cleaned_df.sparkSession
    with scratch_scope(spark):
        projected_df = cleaned_df.select(
            "trip_duration_minutes", "hour", "member_casual", "day_of_week"
        )
        trips = materialize(projected_df, "exploration")
        duration_stats = charts.compute_duration_stats(trips)
        chart_dfs = {
            "duration": charts.duration_histogram(trips, duration_stats),
            "duration_density": charts.duration_density(trips, duration_stats),
            **{
                chart: charts.count_trips_by(trips, *columns)
                for chart, columns in COUNT_CHARTS.items()
            },
        }
        write_tasks = (
            partial(publish, df, f"{folder}/{name}") for name, df in chart_dfs.items()
        )
        published_dfs = dict(zip(chart_dfs, run_concurrently(spark, *write_tasks)))

    bucket_dfs = (
        published_dfs[chart].select(
            lit(chart).alias("chart"), concat_ws(" ", *columns).alias("bucket"), "trips"
        )
        for chart, columns in {"duration": ["bin"], **COUNT_CHARTS}.items()
    )
    return reduce(DataFrame.union, bucket_dfs).filter("trips > 0")


def estimate_distinct_counts(raw_df: DataFrame, sketch_folder: str) -> DataFrame:
    """Store sketches of the input files, then estimate distinct rides and routes from all sketches.

    ``raw_df`` only needs to contain the new files; earlier files are not re-read.
    """
    sketches = build_delivery_sketches(raw_df)
    table = ParquetTable(
        raw_df.sparkSession, sketch_folder, sketches.schema, BY_DELIVERY
    )
    table.replace_partitions(sketches)
    return estimate_running_distinct_counts(table.read())
