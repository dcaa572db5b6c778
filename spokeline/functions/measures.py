"""Aggregate expressions shared by reports and views."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    sqrt,
    try_divide,
)

RIDER_TYPES = ("member", "casual")

# Maximum absolute error for a predicted duration to count as accurate.
ACCURACY_TOLERANCE_MINUTES = 5

# A count above SURGE_FACTOR times the rolling median is an outlier (e.g. a festival or a faulty
# dock), unless it persists for most of the window and so becomes the new baseline.
SURGE_FACTOR = 5
LEVEL_WINDOW_SIZE = 7


def row_count(alias: str) -> Column:
    """Count rows, naming the result ``alias``."""
    return count(lit(1)).alias(alias)


def rider_trips(rider_type: str) -> Column:
    """Count the rows that match the rider type exactly, as ``<rider_type>_trips``."""
    return count_if(col("member_casual") == rider_type).alias(f"{rider_type}_trips")


def mean_duration() -> Column:
    """Return the mean of the non-null trip durations, as ``avg_duration``."""
    return avg("trip_duration_minutes").alias("avg_duration")


def surge_weighting(count_col: str, window: WindowSpec) -> dict[str, Column]:
    """Return a positive count's forecast weight (``trust``) and damped value (``ordinary``).

    The baseline is a rolling median, so it tracks sustained growth and ignores short surges.
    Larger surges get lower weights, which shrinks their damped values toward the baseline.
    """
    recent_counts = [
        col(count_col),
        *(F.lag(count_col, lag).over(window) for lag in range(1, LEVEL_WINDOW_SIZE)),
    ]
    num_observations = least(row_number().over(window), lit(LEVEL_WINDOW_SIZE))
    baseline = sort_array(array(*recent_counts), asc=False)[
        shiftright(num_observations, 1)
    ]
    weight = least(SURGE_FACTOR * baseline / col(count_col), lit(1.0)) ** 2
    return {
        "trust": weight,
        "ordinary": baseline + weight * (col(count_col) - baseline),
    }


def prediction_error(prediction_col: str = "predicted_duration") -> Column:
    """Return the predicted minus the actual ride duration, in minutes."""
    return col(prediction_col) - col("ride_duration")


def is_accurate(error: Column) -> Column:
    """Return whether the error is within tolerance, or null if the error is null."""
    return F.abs(error) <= ACCURACY_TOLERANCE_MINUTES


def mean_absolute_error(error: Column) -> Column:
    """Return the mean absolute error, ignoring nulls."""
    return avg(F.abs(error)).alias("mean_absolute_error")


def accuracy(error: Column) -> Column:
    """Return the fraction of rows within tolerance. Null errors count as inaccurate."""
    fraction = try_divide(count_if(is_accurate(error)), count(lit(1)))
    return fraction.alias("accuracy_within_5_mins")


def error_summary(error: Column) -> list[Column]:
    """Return the mean error (bias), MAE and RMSE, ignoring nulls."""
    return [
        avg(error).alias("mean_error"),
        mean_absolute_error(error),
        sqrt(avg(error * error)).alias("rmse"),
    ]
