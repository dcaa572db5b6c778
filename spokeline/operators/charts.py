"""Aggregations for the exploratory charts."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    when,
)

from spokeline.functions.measures import row_count

BINS = 50
CURVE_POINTS = 200
VIEW_MINUTES = (0, 60)

# At this many bandwidths from its centre a Gaussian kernel is exactly 0 in double precision.
_KERNEL_REACH = 39
_SMALLEST_DENSITY = 1e-15
_DURATION = "trip_duration_minutes"


class DurationStats(NamedTuple):
    """Count, minimum, maximum and sample standard deviation of the non-null durations."""

    size: int
    low: float
    high: float
    deviation: float


def compute_duration_stats(trips: DataFrame) -> DurationStats:
    """Compute the summary statistics needed for the histogram and the density curve."""
    stats = trips.agg(
        *(agg_fn(_DURATION) for agg_fn in (count, F.min, F.max, stddev_samp))
    ).first()
    return DurationStats(stats[0], *(value or 0.0 for value in stats[1:]))


def count_trips_by(trips: DataFrame, *columns: str) -> DataFrame:
    """Count trips grouped by the given columns, excluding null keys since they are not plotted."""
    return trips.dropna(subset=list(columns)).groupBy(*columns).agg(row_count("trips"))


def weekday_hour_matrix(trips: DataFrame) -> DataFrame:
    """Pivot trip counts per weekday into columns ``h0`` to ``h23``; empty cells are null."""
    counts = count_trips_by(
        trips.filter("hour BETWEEN 0 AND 23"), "day_of_week", "hour"
    )
    return counts.groupBy("day_of_week").agg(
        *(expr(f"sum(IF(hour = {hour}, trips, NULL)) AS h{hour}") for hour in range(24))
    )


def duration_histogram(
    trips: DataFrame, stats: DurationStats | None = None, bins: int = BINS
) -> DataFrame:
    """Count all durations in equal-width bins. ``in_view`` flags the bins shown in the chart."""
    sample_size, low, high, _ = stats or compute_duration_stats(trips)
    if low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / bins

    bin_index = floor((col(_DURATION) - low) * bins / (high - low))
    binned = trips.dropna(subset=_DURATION).select(
        least(bin_index, lit(bins - 1)).alias("bin"), lit(1).alias("trips")
    )
    start = bin_edge(col("bin"))
    end = bin_edge(col("bin") + 1)
    return _sum_per_step(binned, bins if sample_size else 0).select(
        "bin",
        start.alias("bin_start"),
        end.alias("bin_end"),
        "trips",
        ((start < VIEW_MINUTES[1]) & (end > VIEW_MINUTES[0])).alias("in_view"),
    )


def duration_density(
    trips: DataFrame,
    stats: DurationStats | None = None,
    points: int = CURVE_POINTS,
    bins: int = BINS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of durations, using Scott's rule for bandwidth.

    Each duration contributes only to the grid points within its kernel's cutoff radius. This is
    exact, and the work per trip falls as more data narrows the bandwidth. Returns an empty
    DataFrame if all durations are equal.
    """
    sample_size, low, high, stddev = stats or compute_duration_stats(trips)
    if low == high:
        schema = (
            "point int, duration_minutes double, density double, expected_trips double"
        )
        return trips.sparkSession.createDataFrame([], schema)
    bandwidth = stddev * sample_size**-0.2
    spacing = (high - low) / (points - 1)
    radius = _KERNEL_REACH * bandwidth / spacing

    position = (col(_DURATION) - low) / spacing
    first_point = greatest(floor(position - radius), lit(0))
    last_point = least(floor(position + radius), lit(points - 1))
    minutes = low + col("point") * (high - low) / (points - 1)
    offset = (minutes - col(_DURATION)) / bandwidth
    kernels = (
        trips.dropna(subset=_DURATION)
        .withColumn("point", explode(sequence(first_point, last_point)))
        .select("point", exp(-offset * offset / 2).alias("mass"))
    )
    estimate = col("mass") / (sample_size * bandwidth * math.sqrt(2 * math.pi))
    density = when(estimate >= _SMALLEST_DENSITY, estimate).otherwise(0.0)
    return _sum_per_step(kernels, points).select(
        "point",
        minutes.alias("duration_minutes"),
        density.alias("density"),
        (density * sample_size * (high - low) / bins).alias("expected_trips"),
    )


def _sum_per_step(frame: DataFrame, steps: int) -> DataFrame:
    """Sum the second column by the first, zero-filling missing steps from 0 to ``steps`` - 1."""
    step_col, value_col = frame.columns
    zeros = frame.sparkSession.range(steps, numPartitions=1).withColumn(
        value_col, lit(0)
    )
    grouped = frame.union(zeros).groupBy(col(step_col).cast("int").alias(step_col))
    return grouped.agg(F.sum(value_col).alias(value_col))
