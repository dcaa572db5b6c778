"""Station availability metrics derived from reported bike and free dock counts.

Readings are sorted per station and day rather than per station, which limits skew when one station
sends a large share of all reports. Time offsets are integer microseconds, which keeps sums exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    to_date,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from spokeline import schemas
from spokeline.functions.measures import row_count
from spokeline.functions.times import MICROS_PER_MINUTE, is_weekend, minutes_between
from spokeline.operators.frames import keep_first_per_key
from spokeline.scratch import materialize

# A reading is valid until the next one, up to this many minutes.
HOLD_MINUTES = 120

_HOUR = 60 * MICROS_PER_MINUTE
_DAY = 24 * _HOUR
_STATION_DAY = ("station_id", "status_date")


def readings(status: DataFrame) -> DataFrame:
    """Drop reports with nulls or negative counts and keep the latest per station and timestamp."""
    complete = status.dropna(subset=schemas.STATION_STATUS.names)
    valid = complete.filter("bikes_available >= 0 AND docks_available >= 0")
    return keep_first_per_key(valid, ["station_id", "reported_at"], [desc("report_id")])


def daily_availability(
    status: DataFrame, stations: DataFrame, hold_minutes: float = HOLD_MINUTES
) -> DataFrame:
    """Compute known, empty and full minutes and time-weighted mean bikes per station and day.

    ``occupancy`` is that mean divided by the registered capacity, or null if the capacity is
    missing or not positive.
    """
    bikes, docks, capacity = map(
        col, ("bikes_available", "docks_available", "capacity")
    )
    return (
        _validity_intervals(status, hold_minutes)
        .groupBy(*_STATION_DAY)
        .agg(
            (F.sum(_duration_micros_if()) / MICROS_PER_MINUTE).alias("known_minutes"),
            (F.sum(_duration_micros_if(bikes == 0)) / MICROS_PER_MINUTE).alias(
                "empty_minutes"
            ),
            (F.sum(_duration_micros_if(docks == 0)) / MICROS_PER_MINUTE).alias(
                "full_minutes"
            ),
            (
                F.sum(bikes.cast("double") * _duration_micros_if())
                / F.sum(_duration_micros_if())
            ).alias("avg_bikes"),
        )
        .join(stations.select("station_id", "capacity"), "station_id", "left")
        .withColumn("occupancy", when(capacity > 0, col("avg_bikes") / capacity))
        .drop("capacity")
    )


def lost_departures(
    status: DataFrame,
    trips: DataFrame,
    min_stocked_minutes: float = 60,
    hold_minutes: float = HOLD_MINUTES,
) -> DataFrame:
    """Estimate the departures each station lost while empty, using its rate while stocked.

    Rates are computed per hour of day, separately for weekdays and weekends. A time slot stocked
    for less than ``min_stocked_minutes`` has no rate and is excluded from the estimate.
    """
    bikes = col("bikes_available")
    hours = explode(expr(f"sequence(since DIV {_HOUR}, (until - 1) DIV {_HOUR})"))
    hourly_intervals = (
        _validity_intervals(status, hold_minutes)
        .withColumn("hour", hours)
        .withColumns(
            {
                "since": greatest("since", col("hour") * _HOUR),
                "until": least("until", (col("hour") + 1) * _HOUR),
            }
        )
    )
    departures = (
        trips.dropna(subset=["start_station_id", "started_at"])
        .groupBy(
            col("start_station_id").alias("station_id"), *_day_and_time("started_at")
        )
        .agg(row_count("departures"))
        .withColumn("hour", expr(f"since DIV {_HOUR}"))
    )
    hour_window = Window.partitionBy(*_STATION_DAY, "hour").orderBy("since")
    is_served = col("since") < F.max(when(bikes > 0, col("until"))).over(hour_window)
    has_rate = col("stocked") >= min_stocked_minutes * MICROS_PER_MINUTE
    estimated_lost = when(has_rate, col("served") * try_divide("empty", "stocked"))
    return (
        hourly_intervals.unionByName(departures, allowMissingColumns=True)
        .withColumn("served", when(is_served, col("departures")))
        .groupBy("station_id", "hour", is_weekend("status_date"))
        .agg(
            F.sum(_duration_micros_if(bikes > 0)).alias("stocked"),
            F.sum(_duration_micros_if(bikes == 0)).alias("empty"),
            F.sum("served").alias("served"),
        )
        .filter("stocked + empty > 0")
        .groupBy("station_id")
        .agg(
            (F.sum("stocked") / MICROS_PER_MINUTE).alias("stocked_minutes"),
            (F.sum("empty") / MICROS_PER_MINUTE).alias("empty_minutes"),
            zeroifnull(F.sum("served")).alias("served_departures"),
            zeroifnull(F.sum(estimated_lost)).alias("lost_departures"),
        )
    )


def stock_state() -> Column:
    """Classify a station reading as ``empty``, ``full`` or ``normal``."""
    is_full = col("docks_available") == 0
    return (
        when(col("bikes_available") == 0, "empty")
        .when(is_full, "full")
        .otherwise("normal")
    )


def episodes(states: DataFrame, alert_minutes: float) -> DataFrame:
    """Group each station's consecutive rows with the same ``state`` into episodes.

    The input also needs ``station_id``, ``reported_at`` and a ``readings`` count. ``alerted_at`` is
    the time of the episode's first row at least ``alert_minutes`` after ``began_at``, and
    ``cleared_at`` is the start of the next episode. Each is null if there is none.
    """

    def get_run_start(time_col: str, *partition_cols: Column) -> Column:
        window = Window.partitionBy("station_id", *partition_cols).orderBy(time_col)
        state_changed = ~col("state").eqNullSafe(lag("state").over(window))
        return F.max(when(state_changed, col(time_col))).over(window)

    with_runs = states.withColumn(
        "run", get_run_start("reported_at", to_date("reported_at"))
    )
    with_runs = materialize(with_runs, "daily-runs")
    runs = with_runs.select("station_id", "run", "state").distinct()
    is_overdue = minutes_between("began_at", "reported_at") >= alert_minutes
    next_start = lead("began_at").over(
        Window.partitionBy("station_id").orderBy("began_at")
    )
    return (
        with_runs.join(runs.withColumn("began_at", get_run_start("run")), runs.columns)
        .groupBy("station_id", "began_at", "state")
        .agg(
            F.min(when(is_overdue, col("reported_at"))).alias("alerted_at"),
            F.sum("readings").alias("readings"),
        )
        .withColumn("cleared_at", next_start)
    )


def _day_and_time(time_col: str) -> list[Column]:
    micros_of_day = pmod(unix_micros(time_col), lit(_DAY))
    return [to_date(time_col).alias("status_date"), micros_of_day.alias("since")]


def _validity_intervals(status: DataFrame, hold_minutes: float) -> DataFrame:
    """Split each reading's validity interval by date.

    ``since`` and ``until`` are microsecond offsets from the start of that date.
    """
    hold_micros = round(hold_minutes * MICROS_PER_MINUTE)
    if hold_micros <= 0:
        raise ValueError("A reading must hold for some time.")
    count_cols = "bikes_available", "docks_available"
    next_start = lead("since").over(Window.partitionBy(*_STATION_DAY).orderBy("since"))
    day_offsets = expr(f"sequence(0, int((since + {hold_micros - 1}) DIV {_DAY}))")
    return (
        readings(status)
        .select("station_id", *_day_and_time("reported_at"), *count_cols)
        .withColumn("days_on", explode(day_offsets))
        .withColumn("status_date", date_add("status_date", "days_on"))
        .withColumn("since", col("since") - col("days_on") * _DAY)
        .withColumn("until", least(next_start, col("since") + hold_micros, lit(_DAY)))
        .select(
            *_STATION_DAY,
            greatest("since", lit(0)).alias("since"),
            "until",
            *count_cols,
        )
        .filter("since < until")
    )


def _duration_micros_if(condition: Column | bool = True) -> Column:
    return when(lit(condition), col("until") - col("since")).otherwise(0)
