"""Station utilization, demand and bike flow metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_trunc,
    datediff,
    dayofweek,
    desc,
    expr,
    greatest,
    hour,
    lag,
    lead,
    lit,
    rank,
    row_number,
    sqrt,
    to_date,
    trunc,
    unix_date,
    weekday,
    when,
    window,
    zeroifnull,
)

from spokeline.functions.measures import RIDER_TYPES, rider_trips, row_count
from spokeline.functions.times import is_weekend
from spokeline.operators.balances import balance_extremes
from spokeline.operators.frames import fill_date_gaps, spread_by
from spokeline.scratch import materialize

# Number of preceding weeks used to compute a station's baseline demand.
BASELINE_WEEKS = 4


def station_events(trips: DataFrame) -> DataFrame:
    """Explode trips into station events: ``change`` is -1 for a departure and +1 for an arrival."""
    events = trips.selectExpr("""inline(array(
            struct(start_station_id AS station_id, started_at AS at, -1 AS change),
            struct(end_station_id AS station_id, ended_at AS at, 1 AS change)
        ))""")
    return events.dropna(subset="station_id")


def flow_counts() -> list[Column]:
    """Return the departure, arrival and net flow aggregates for :func:`station_events`."""
    return [
        count_if(col("change") < 0).alias("departures"),
        count_if(col("change") > 0).alias("arrivals"),
        F.sum("change").alias("net_flow"),
    ]


def daily_demand(trips: DataFrame) -> DataFrame:
    """Count departures as ``demand`` per ``station_id`` and ``demand_date``, omitting empty days."""
    return (
        trips.dropna(subset=["start_station_id", "started_at"])
        .selectExpr(
            "start_station_id AS station_id", "to_date(started_at) AS demand_date"
        )
        .groupBy("station_id", "demand_date")
        .agg(row_count("demand"))
    )


def compute_utilization(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute departures, arrivals and daily uses per dock for every station, registered or not."""
    flows = station_events(trips).groupBy("station_id").agg(*flow_counts())
    registered = stations.selectExpr(
        "station_id", "true AS is_listed", "station_name", "capacity"
    )
    num_days = trips.agg(
        datediff(F.max("started_at"), F.min("started_at")) + 1
    ).scalar()
    uses_per_dock = (col("departures") + col("arrivals")) / col("capacity")
    return (
        registered.join(flows, "station_id", "full")
        .fillna({"is_listed": False, "departures": 0, "arrivals": 0, "net_flow": 0})
        .withColumn(
            "uses_per_dock_day", when(col("capacity") > 0, uses_per_dock / num_days)
        )
    )


def compute_hourly_flow(trips: DataFrame) -> DataFrame:
    """Aggregate hourly flow per station for weekdays and weekends, flagging each peak hour."""
    peak_window = Window.partitionBy("station_id", "is_weekend").orderBy(
        desc(col("departures") + col("arrivals")), "hour"
    )
    return (
        station_events(trips)
        .dropna(subset="at")
        .groupBy(
            "station_id", is_weekend("at").alias("is_weekend"), hour("at").alias("hour")
        )
        .agg(*flow_counts())
        .withColumn("is_peak", row_number().over(peak_window) == 1)
    )


def compute_daily_required_stock(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to serve the day's trips."""
    events = (
        station_events(trips).dropna(subset="at").withColumn("flow_date", to_date("at"))
    )
    return (
        balance_extremes(events, ["station_id", "flow_date"])
        .selectExpr(
            "station_id",
            "flow_date",
            "net AS net_flow",
            "greatest(-lowest, 0) AS bikes_needed",
            "greatest(highest, 0) AS docks_needed",
        )
        .join(stations.select("station_id", "capacity"), "station_id", "left")
        .withColumn("needs_rebalancing", expr("bikes_needed + docks_needed > capacity"))
    )


def rank_stations_by_month(trips: DataFrame) -> DataFrame:
    """Rank stations by monthly departures and add the previous month's trip count and rank."""
    month_window = Window.partitionBy("month_start")
    station_window = Window.partitionBy("start_station_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(station_window) == add_months(
        "month_start", -1
    )
    return (
        trips.dropna(subset=["start_station_id", "started_at"])
        .groupBy(trunc("started_at", "month").alias("month_start"), "start_station_id")
        .agg(row_count("trips"))
        .withColumns(
            {
                "trip_share": col("trips") / F.sum("trips").over(month_window),
                "place": rank().over(month_window.orderBy(desc("trips"))),
            }
        )
        .withColumns(
            {
                f"previous_{name}": when(is_consecutive, lag(name).over(station_window))
                for name in ("trips", "place")
            }
        )
    )


def detect_demand_spikes(
    trips: DataFrame, min_ratio: float = 2, min_score: float = 3
) -> DataFrame:
    """Find days when a station's demand far exceeded its baseline for that day of the week.

    The score is a z-score that assumes Poisson-distributed trip counts.
    """
    daily = daily_demand(trips)
    lookback_days = 7 * BASELINE_WEEKS
    baseline_window = (
        Window.partitionBy("station_id", weekday("demand_date"))
        .orderBy(unix_date("demand_date"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline = zeroifnull(F.sum("demand").over(baseline_window)) / BASELINE_WEEKS
    first_eligible_date = daily.agg(
        date_add(F.min("demand_date"), lookback_days)
    ).scalar()
    actual = col("trips")
    expected = col("expected_trips")
    return (
        daily.select(
            col("station_id").alias("start_station_id"),
            col("demand_date").alias("trip_date"),
            col("demand").alias("trips"),
            baseline.alias("expected_trips"),
        )
        .withColumn("score", (actual - expected) / sqrt(greatest(expected, lit(1))))
        .filter(col("trip_date") >= first_eligible_date)
        .filter((actual >= min_ratio * expected) & (col("score") >= min_score))
    )


def detect_outages(trips: DataFrame, min_expected: float = 10) -> DataFrame:
    """Detect likely station outages from consecutive hours with no departures or arrivals.

    ``expected_events`` is the station's average share of system-wide events applied to the gap, so
    nights and bad weather do not cause false positives. With 10 expected events, the probability of
    seeing none by chance is about 1 in 22,000. An ongoing gap is evaluated up to the system's last
    active hour and has a null ``silent_until``.
    """
    events = station_events(trips).dropna(subset="at")
    by_station_hour = events.groupBy(
        "station_id", date_trunc("hour", "at").alias("hour")
    )
    station_hourly = materialize(
        by_station_hour.agg(row_count("events")), "active-hours"
    )
    # There is only one row per hour, so an unpartitioned window is safe for the running total.
    system_hourly = (
        station_hourly.groupBy("hour")
        .agg(F.sum("events").alias("system_events"))
        .withColumn("through", F.sum("system_events").over(Window.orderBy("hour")))
        .selectExpr(
            "hour",
            "through",
            "through - system_events AS before",
            "max(through) OVER () - through AS after",
        )
    )
    station_window = Window.partitionBy("station_id")
    ordered_window = station_window.orderBy("hour")
    events_until_next = lead("before").over(ordered_window) - col("through")
    trailing_events = when(events_until_next.isNull(), col("after")).otherwise(0)
    gap_events = coalesce(events_until_next, trailing_events)
    system_total = (
        F.max("through").over(station_window)
        - F.min("before").over(station_window)
        + trailing_events
    )
    return (
        station_hourly.join(system_hourly, "hour")
        .select(
            "station_id",
            expr("try_add(hour, INTERVAL 1 HOUR)").alias("silent_from"),
            lead("hour").over(ordered_window).alias("silent_until"),
            (gap_events / system_total * F.sum("events").over(station_window)).alias(
                "expected_events"
            ),
        )
        .filter(col("expected_events") >= min_expected)
    )


def build_demand_features(trips: DataFrame) -> DataFrame:
    """Build gap-filled daily demand per station, with lags and a rolling mean of prior days only."""
    daily = daily_demand(trips)
    last_date = daily.agg(F.max("demand_date")).scalar()
    station_window = Window.partitionBy("station_id").orderBy("demand_date")
    rolling_window = station_window.rowsBetween(-28, -1)
    by_station = spread_by(daily, "station_id")
    series = fill_date_gaps(
        by_station, "demand_date", {"demand": 0}, ["station_id"], last_date
    )
    return series.withColumns(
        {
            "day_of_week": dayofweek("demand_date"),
            "lag_1": lag("demand", 1).over(station_window),
            "lag_7": lag("demand", 7).over(station_window),
            "mean_28": when(
                row_number().over(station_window) > 28,
                F.sum("demand").over(rolling_window) / 28,
            ),
        }
    )


def aggregate_station_day_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trips per start station and day into totals that can be merged incrementally."""
    return (
        trips.dropna(subset=["start_station_id", "started_at"])
        .groupBy("start_station_id", to_date("started_at").alias("trip_date"))
        .agg(
            row_count("trips"),
            *map(rider_trips, RIDER_TYPES),
            count("trip_duration_minutes").alias("timed_trips"),
            F.sum("trip_duration_minutes").alias("total_minutes"),
            F.max("trip_duration_minutes").alias("max_duration"),
        )
    )


def count_sliding_window_departures(
    trips: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Count departures per station in ``window_duration`` windows starting every ``slide_duration``.

    Trips are pre-aggregated into tumbling windows, so only the counts are replicated across
    overlapping windows.
    """
    tumbling_counts = trips.groupBy(
        "start_station_id", window("started_at", slide_duration).alias("step")
    ).agg(row_count("departures"), rider_trips("member"))
    return (
        tumbling_counts.groupBy(
            "start_station_id",
            window(col("step.start"), window_duration, slide_duration),
        )
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("member_trips").alias("member_trips"),
        )
        .selectExpr(
            "start_station_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "departures",
            "member_trips",
        )
    )
