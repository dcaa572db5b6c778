"""Ridership metrics: trip volume and duration by rider type and time period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    grouping_id,
    hour,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    to_date,
    to_timestamp,
    try_divide,
    when,
)

from spokeline import schemas
from spokeline.functions.measures import (
    RIDER_TYPES,
    mean_duration,
    rider_trips,
    row_count,
)
from spokeline.functions.times import is_weekend
from spokeline.operators.balances import balance_extremes
from spokeline.operators.frames import explode_dates, fill_date_gaps
from spokeline.operators.quantiles import compute_exact_quantiles
from spokeline.scratch import materialize

# Exactly 52 weeks, so that each day is compared with the same weekday.
YEAR_OVER_YEAR_LAG_DAYS = 364

_FENCE_TOLERANCE_MINUTES = 1e-6


def summarize_rider_behavior(trips: DataFrame) -> DataFrame:
    """Summarize trip volume and duration by rider type, weekend flag and hour."""
    rider_type = col("member_casual")
    keys = {
        "rider_type": when(rider_type.isin(*RIDER_TYPES), rider_type).otherwise(
            "other"
        ),
        "is_weekend": is_weekend("started_at"),
        "hour": hour("started_at"),
    }
    round_trips = expr("count_if(start_station_id = end_station_id) AS round_trips")
    group_stats = compute_exact_quantiles(
        trips.dropna(subset="started_at").withColumns(keys),
        list(keys),
        "trip_duration_minutes",
        {"median_duration": 0.5, "p90_duration": 0.9},
        also=[row_count("trips"), round_trips, mean_duration()],
    )
    share = col("trips") / F.sum("trips").over(Window.partitionBy("rider_type"))
    return group_stats.select(
        *keys,
        "trips",
        share.alias("share_of_type"),
        "round_trips",
        "avg_duration",
        "median_duration",
        "p90_duration",
    )


def build_seasonal_rollup(trips: DataFrame) -> DataFrame:
    """Roll up usage by year, month and rider type; ``level`` marks subtotals and the grand total."""
    dimensions = ("year", "month", "member_casual")
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'rider' WHEN 1 THEN 'month' WHEN 3 THEN 'year'"
        " ELSE 'total' END"
    )
    measures = {
        "trips": F.sum("trips"),
        "total_minutes": F.sum("minutes"),
        "avg_duration": _weighted_mean_duration(),
        "active_stations": count_distinct("start_station_id"),
    }
    # A zero-trip placeholder row ensures a grand total even when the table is empty.
    placeholder = trips.sparkSession.range(1, numPartitions=1).toDF("trips")
    return (
        _aggregate_usage(trips, *dimensions, "start_station_id")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level", *dimensions, *measures)
        .filter("trips > 0 OR level = 'total'")
    )


def usage_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of dashboard metrics over rider type, bike type and weekday.

    ``rolled_up`` is a bitmask of the aggregated dimensions: 4, 2 and 1, respectively.
    """
    dimensions = ("member_casual", "rideable_type", "day_of_week")
    return (
        _aggregate_usage(trips, *dimensions, *schemas.ROUTE_COLUMNS)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("trips").alias("trips"),
            _weighted_mean_duration().alias("avg_duration"),
            count_distinct(*schemas.ROUTE_COLUMNS).alias("routes"),
        )
        .select("rolled_up", *dimensions, "trips", "avg_duration", "routes")
    )


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Count trips on every calendar day, with a 7-day moving average and year-over-year growth."""
    daily_counts = (
        trips.dropna(subset="started_at")
        .groupBy(to_date("started_at").alias("trip_date"))
        .agg(row_count("trips"), *map(rider_trips, RIDER_TYPES))
    )
    # An unpartitioned window is safe because there is only one row per day.
    date_window = Window.orderBy("trip_date")
    week_window = date_window.rowsBetween(-6, 0)
    prior_year_trips = lag("trips", YEAR_OVER_YEAR_LAG_DAYS).over(date_window)
    return fill_date_gaps(
        daily_counts, "trip_date", dict.fromkeys(daily_counts.columns[1:], 0)
    ).withColumns(
        {
            "avg_7_days": when(
                count("trips").over(week_window) == 7, avg("trips").over(week_window)
            ),
            "trips_year_before": prior_year_trips,
            "yearly_growth": try_divide(
                col("trips") - prior_year_trips, prior_year_trips
            ),
        }
    )


def compute_daily_peak_concurrency(
    trips: DataFrame, cutoff_date: date | None = None
) -> DataFrame:
    """Compute each day's active rides, peak concurrency and the time the peak was first reached.

    A ride counts on every date it overlaps, so an incorrect end time far in the future adds a row
    for each day until then. Dates after ``cutoff_date``, if given, are excluded.
    """
    # Assign midnight end times to the previous day so that opening counts only include active rides.
    events = trips.filter("ended_at > started_at").selectExpr("""inline(array(
            struct(to_date(started_at) AS day, started_at AS at, 1 AS change),
            struct(to_date(ended_at - INTERVAL 1 MICROSECOND) AS day, ended_at AS at, -1 AS change)
        ))""")
    # There is one row per day from here on, so the running total can use an unpartitioned window.
    date_window = Window.orderBy("day")
    closing_count = F.sum("net").over(
        date_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_fill_until = when(
        closing_count > 0, date_sub(lead("day").over(date_window), 1)
    )
    daily_balances = balance_extremes(events, ["day"]).withColumns(
        {
            "closing": closing_count,
            "until": least(coalesce(forward_fill_until, "day"), lit(cutoff_date)),
        }
    )

    has_events = col("trip_date") == col("day")
    opening_count = col("closing") - when(has_events, col("net")).otherwise(0)
    exceeds_opening = has_events & (col("highest") > 0)
    return explode_dates(
        daily_balances, "day", "until", "trip_date", spread=True
    ).select(
        "trip_date",
        (opening_count + when(has_events, col("added")).otherwise(0)).alias(
            "active_rides"
        ),
        (opening_count + when(exceeds_opening, col("highest")).otherwise(0)).alias(
            "peak_rides"
        ),
        when(exceeds_opening, col("highest_at"))
        .otherwise(to_timestamp("trip_date"))
        .alias("peak_at"),
    )


def duration_outliers(
    trips: DataFrame, min_trips: int = 20, iqr_multiplier: float = 3
) -> DataFrame:
    """Return trips whose duration exceeds Q3 + ``iqr_multiplier`` * IQR for their start station.

    Stations with fewer than ``min_trips`` trips of positive duration are skipped.
    """
    duration = col("trip_duration_minutes")
    valid_trips = trips.filter(isnotnull("start_station_id") & (duration > 0))
    quartiles = compute_exact_quantiles(
        valid_trips,
        ["start_station_id"],
        "trip_duration_minutes",
        {"q1": 0.25, "q3": 0.75},
        also=[row_count("trips")],
    )
    upper_fences = quartiles.filter(col("trips") >= min_trips).select(
        "start_station_id",
        (col("q3") + iqr_multiplier * (col("q3") - col("q1"))).alias("upper_fence"),
    )
    return (
        valid_trips.join(
            materialize(upper_fences, "duration-fences"), "start_station_id"
        )
        .filter(duration - col("upper_fence") > _FENCE_TOLERANCE_MINUTES)
        .select("ride_id", "start_station_id", "trip_duration_minutes", "upper_fence")
    )


def _aggregate_usage(trips: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate additive measures so that rollups and cubes expand groups instead of trips."""
    return trips.groupBy(*keys).agg(
        row_count("trips"),
        F.sum("trip_duration_minutes").alias("minutes"),
        count("trip_duration_minutes").alias("timed_trips"),
    )


def _weighted_mean_duration() -> Column:
    return try_divide(F.sum("minutes"), F.sum("timed_trips"))
