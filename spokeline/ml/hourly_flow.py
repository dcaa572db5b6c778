"""Hourly forecasts of departures, arrivals and bike availability for a given day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    timestamp_add,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from spokeline.functions.measures import surge_weighting
from spokeline.functions.times import is_weekend, time_literal
from spokeline.operators.frames import explode_dates, spread_by
from spokeline.operators.stations import compute_daily_required_stock, station_events

# Decay half-lives in days. Volume is seasonal, whereas the hourly profile changes slowly.
VOLUME_HALF_LIFE = 14
PROFILE_HALF_LIFE = 120
# Weight of weekdays when forecasting a weekend day, and vice versa.
OTHER_DAY_TYPE_WEIGHT = 0.02
# Strength, in events, of the system-wide hourly profile used as each station's prior.
SYSTEM_PROFILE_PRIOR_EVENTS = 30
RECENT_WEEKS = 4

_DIRECTIONS = {"departures": -1, "arrivals": 1}


def last_start_date(trips: DataFrame) -> date | None:
    """Return the latest trip start date."""
    return trips.agg(to_date(F.max("started_at"))).first()[0]


def forecast_hourly_flow(trips: DataFrame, stations: DataFrame, day: date) -> DataFrame:
    """Return predicted and actual hourly departures and arrivals per registered station on ``day``.

    The baseline is the hourly mean over days of the same type (weekday or weekend) in the last four
    weeks. It is shrunk towards a smoothed estimate to the extent that variance explains the gap, so
    stable stations keep their recent mean and low-volume or surging ones get the smoothed estimate.

    The smoothed estimate distributes the station's recent volume by its hourly profile, which is
    shrunk towards the system-wide profile when data is sparse. Only events before ``day`` are used.
    """
    # Include days without events as zero-volume days.
    first_date_df = trips.agg(to_date(F.min("started_at")).alias("first_date"))
    calendar_df = explode_dates(first_date_df, "first_date", lit(day), "event_date")
    weighted_days = calendar_df.agg(
        F.sum(_decay_weight(day, VOLUME_HALF_LIFE))
    ).scalar()
    num_days = RECENT_WEEKS * (2 if day.weekday() >= 5 else 5)

    def predict_flow(direction: str) -> Column:
        window = Window.partitionBy("station_id")
        station_profile = col(f"rhythm_{direction}")
        system_profile = col(f"system_{direction}")
        system_share = try_divide(system_profile, F.sum(system_profile).over(window))
        share = (station_profile + SYSTEM_PROFILE_PRIOR_EVENTS * system_share) / (
            F.sum(station_profile).over(window) + SYSTEM_PROFILE_PRIOR_EVENTS
        )
        volume = try_divide(F.sum(f"volume_{direction}").over(window), col("days_seen"))
        recent_mean = col(f"recent_{direction}") / num_days
        variance = (col(f"squares_{direction}") / num_days - recent_mean**2) / (
            num_days - 1
        )
        delta = zeroifnull(volume * share) - recent_mean
        shrinkage = try_divide(
            F.sum(variance).over(window), F.sum(delta**2).over(window)
        )
        prediction = recent_mean + delta * least(shrinkage, lit(1.0))
        return greatest(prediction, lit(0.0)).alias(f"predicted_{direction}")

    hours = stations.select(
        "station_id", explode(sequence(lit(0), lit(23))).alias("hour")
    )
    hour_window = Window.partitionBy("hour")
    return (
        hours.join(_hourly_sums(trips, day), ["station_id", "hour"], "left")
        .fillna(0)
        .withColumns(
            {f"system_{d}": F.sum(f"rhythm_{d}").over(hour_window) for d in _DIRECTIONS}
        )
        .withColumn("days_seen", weighted_days)
        .select(
            "station_id",
            timestamp_add("HOUR", col("hour"), time_literal(day)).alias("hour_start"),
            *(f"actual_{direction}" for direction in _DIRECTIONS),
            *map(predict_flow, _DIRECTIONS),
        )
    )


def estimate_opening_stock(
    trips: DataFrame, stations: DataFrame, day: date
) -> DataFrame:
    """Estimate ``bikes`` per station at the start of ``day`` when no observed count is available.

    The previous day's opening stock is bounded by the bikes and free docks needed to cover its peak
    net outflow and inflow. The estimate is the midpoint of that range plus that day's net flow.
    """
    prev_day = day - timedelta(days=1)
    start = time_literal(prev_day)
    end = time_literal(day)
    on_prev_day = col("started_at").between(start, end) | col("ended_at").between(
        start, end
    )
    required_df = compute_daily_required_stock(
        trips.filter(on_prev_day), stations
    ).filter(col("flow_date") == lit(prev_day))
    offset = zeroifnull(expr("(bikes_needed - docks_needed) / 2 + net_flow"))
    return stations.join(required_df.drop("capacity"), "station_id", "left").select(
        "station_id", (col("capacity") / 2 + offset).alias("bikes")
    )


def forecast_availability(
    trips: DataFrame,
    stations: DataFrame,
    day: date,
    opening_stock: DataFrame | None = None,
) -> DataFrame:
    """Forecast bikes and free docks at the end of each hour, assuming no rebalancing.

    ``opening_stock`` holds ``station_id`` and ``bikes`` at midnight and is estimated if omitted.
    Stock is clamped between zero and capacity. ``outlook`` is ``empty``, ``full`` or ``ok``, or
    ``unknown`` with null availability if the station's capacity or stock is missing.
    """
    if opening_stock is None:
        opening_stock = estimate_opening_stock(trips, stations, day)
    capacity = col("capacity")
    bikes = col("predicted_bikes")

    def clamp_stock(stock: Column) -> Column:
        return least(greatest(stock, lit(0.0)), capacity)

    running_window = Window.partitionBy("station_id").orderBy("hour_start")
    # Each station has only 24 rows, so the collected arrays stay small.
    flows = collect_list(expr("predicted_arrivals - predicted_departures")).over(
        running_window
    )
    stock = aggregate(
        "changes",
        clamp_stock(col("bikes")),
        lambda acc, net_flow: clamp_stock(acc + net_flow),
    )
    outlook = when(bikes.isNull(), "unknown").when(bikes < 1, "empty")
    return (
        forecast_hourly_flow(trips, stations, day)
        .withColumn("changes", flows)
        .join(stations.select("station_id", "capacity"), "station_id")
        .join(opening_stock, "station_id", "left")
        .withColumn("predicted_bikes", when((capacity > 0) & isnotnull("bikes"), stock))
        .select(
            "station_id",
            "hour_start",
            "capacity",
            "predicted_departures",
            "predicted_arrivals",
            "predicted_bikes",
            (capacity - bikes).alias("predicted_free_docks"),
            outlook.when(capacity - bikes < 1, "full").otherwise("ok").alias("outlook"),
        )
    )


def _is_same_day_type(day: date) -> Column:
    return is_weekend("event_date") == is_weekend(lit(day))


def _decay_weight(day: date, half_life: int) -> Column:
    """Weight ``event_date`` by recency and day type; dates on or after ``day`` get zero."""
    age = datediff(lit(day), "event_date")
    day_type_weight = when(_is_same_day_type(day), 1).otherwise(OTHER_DAY_TYPE_WEIGHT)
    return when(age > 0, day_type_weight * F.pow(0.5, age / half_life)).otherwise(0.0)


def _hourly_sums(trips: DataFrame, day: date) -> DataFrame:
    """Aggregate actual counts on ``day`` and weighted history by station, hour and direction."""
    hour_window = Window.partitionBy(
        "station_id", "hour", "change", is_weekend("event_date")
    )
    is_recent = datediff(lit(day), "event_date").between(
        1, 7 * RECENT_WEEKS
    ) & _is_same_day_type(day)
    recent_count = when(is_recent, col("count")).otherwise(0)
    measures = {
        "recent": recent_count,
        "squares": recent_count**2,
        "actual": when(col("event_date") == day, col("count")).otherwise(0),
        "volume": col("ordinary") * _decay_weight(day, VOLUME_HALF_LIFE),
        "rhythm": col("ordinary") * _decay_weight(day, PROFILE_HALF_LIFE),
    }
    return (
        station_events(trips)
        .dropna(subset="at")
        .selectExpr(
            "station_id", "hour(at) AS hour", "change", "to_date(at) AS event_date"
        )
        .groupBy("station_id", "hour", "change", "event_date")
        .count()
        .transform(spread_by, "station_id", "hour")
        .withColumns(surge_weighting("count", hour_window.orderBy("event_date")))
        .withColumns(measures)
        .groupBy("station_id", "hour")
        .agg(
            *(
                expr(
                    f"sum(IF(change = {change}, {measure}, 0)) AS {measure}_{direction}"
                )
                for measure in measures
                for direction, change in _DIRECTIONS.items()
            )
        )
    )
