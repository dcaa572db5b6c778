"""Reports on stations and the routes between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.ml.station_types import cluster_stations
from spokeline.operators import (
    availability,
    network,
    rebalancing,
    routes,
    sketches,
    stations,
)
from spokeline.plans import sql_fragments as sql
from spokeline.scratch import new_scratch_path
from spokeline.sources.dataset import read_table, read_tables
from spokeline.sources.parquet_table import publish

_ROUTES_CTE = """
    routes AS (
        SELECT start_station_id AS origin, end_station_id AS destination, count(*) AS trips
        FROM bike_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
        GROUP BY ALL)"""


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's departures, arrivals and daily usage per dock."""
    trips_df, stations_df = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    return stations.compute_utilization(trips_df, stations_df)


STATION_UTILIZATION_SQL = f"""
WITH {sql.STATION_EVENTS_CTE}
SELECT *, (departures + arrivals) / IF(capacity > 0, capacity, NULL)
          / (SELECT max(started_at)::DATE - min(started_at)::DATE + 1 FROM bike_trips)
              AS uses_per_dock_day
FROM (SELECT coalesce(s.station_id, e.station_id) AS station_id,
             s.station_id IS NOT NULL AS is_listed, station_name, capacity, {sql.FLOW_COUNTS}
      FROM bike_stations s FULL JOIN station_events e ON s.station_id = e.station_id
      GROUP BY 1, 2, 3, 4)"""


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net flow per station, separately for weekdays and weekends."""
    return stations.compute_hourly_flow(read_table(spark, data_dir, "bike_trips"))


STATION_HOURLY_FLOW_SQL = f"""
WITH {sql.STATION_EVENTS_CTE}
SELECT station_id, isodow(event_time) > 5 AS is_weekend, hour(event_time)::INT AS hour,
       {sql.FLOW_COUNTS},
       row_number() OVER (PARTITION BY station_id, is_weekend ORDER BY count(*) DESC, hour) = 1
           AS is_peak
FROM station_events WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"""


def station_daily_stock_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute required bikes and free docks per station and day, flagging totals over capacity."""
    trips_df, stations_df = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    return stations.compute_daily_required_stock(trips_df, stations_df)


STATION_DAILY_STOCK_NEED_SQL = f"""
WITH {sql.STATION_EVENTS_CTE},
balances AS (
    SELECT *, event_time::DATE AS flow_date,
           sum(change) OVER (PARTITION BY station_id, event_time::DATE ORDER BY event_time)
               AS balance
    FROM station_events WHERE event_time IS NOT NULL)
SELECT station_id, flow_date, sum(change)::BIGINT AS net_flow,
       greatest(-min(balance), 0)::BIGINT AS bikes_needed,
       greatest(max(balance), 0)::BIGINT AS docks_needed,
       capacity, bikes_needed + docks_needed > capacity AS needs_rebalancing
FROM balances LEFT JOIN bike_stations USING (station_id) GROUP BY station_id, flow_date, capacity"""


def plan_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan bike moves that offset each day's net flow, preferring nearby stations."""
    trips_df, stations_df = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    return rebalancing.compute_rebalancing_moves(trips_df, stations_df)


def monthly_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by monthly departures, including the previous month's count and rank."""
    return stations.rank_stations_by_month(read_table(spark, data_dir, "bike_trips"))


MONTHLY_STATION_RANKING_SQL = """
WITH ranked AS (
    SELECT date_trunc('month', started_at)::DATE AS month_start, start_station_id,
           count(*) AS trips,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS trip_share,
           rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC)::INT AS place
    FROM bike_trips WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2)
SELECT r.*, p.trips AS previous_trips, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p
  ON p.start_station_id = r.start_station_id AND p.month_start + INTERVAL 1 MONTH = r.month_start"""


def station_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a station's demand far exceeded its baseline for that weekday."""
    return stations.detect_demand_spikes(read_table(spark, data_dir, "bike_trips"))


STATION_DEMAND_SPIKES_SQL = f"""
WITH {sql.DAILY_DEMAND_CTE},
compared AS (
    SELECT d.station_id AS start_station_id, d.day AS trip_date, d.trips,
           coalesce(sum(e.trips), 0) / 4 AS expected_trips
    FROM daily d
    LEFT JOIN daily e ON e.station_id = d.station_id AND d.day - e.day IN (7, 14, 21, 28)
    WHERE d.day >= (SELECT min(day) + 28 FROM daily) GROUP BY 1, 2, 3)
SELECT *, (trips - expected_trips) / sqrt(greatest(expected_trips, 1)) AS score
FROM compared WHERE trips >= 2 * expected_trips AND score >= 3"""


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in station activity that are longer than expected given system-wide traffic."""
    return stations.detect_outages(read_table(spark, data_dir, "bike_trips"))


def archived_station_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer station closures from trips in the archived year, which has no closure records."""
    return stations.detect_outages(read_table(spark, data_dir, "archived_trips"))


def _outages_sql(trips_table: str) -> str:
    return f"""
    WITH active AS (
        SELECT DISTINCT station_id, hour, rank() OVER (ORDER BY hour) - 1 AS earlier,
               count(*) OVER (ORDER BY hour) AS so_far, count(*) OVER () AS total,
               count(*) OVER (PARTITION BY station_id) AS own
        FROM (SELECT unnest([start_station_id, end_station_id]) AS station_id,
                     date_trunc('hour', unnest([started_at, ended_at])) AS hour FROM {trips_table})
        WHERE station_id IS NOT NULL AND hour IS NOT NULL)
    SELECT station_id, try(hour + INTERVAL 1 HOUR) AS silent_from,
           lead(hour) OVER series AS silent_until,
           (coalesce(lead(earlier) OVER series, total) - so_far)
               / (IF(silent_until IS NULL, total, max(so_far) OVER station)
                  - min(earlier) OVER station) * own AS expected_events
    FROM active
    WINDOW station AS (PARTITION BY station_id), series AS (PARTITION BY station_id ORDER BY hour)
    QUALIFY expected_events >= 10"""


STATION_OUTAGES_SQL = _outages_sql("bike_trips")
ARCHIVED_STATION_CLOSURES_SQL = _outages_sql("archived_trips")


def station_availability(
    spark: SparkSession, data_dir: str, hold_minutes: float = availability.HOLD_MINUTES
) -> DataFrame:
    """Compute minutes empty, minutes full and average occupancy per station and day."""
    status_df, stations_df = read_tables(
        spark, data_dir, "station_status", "bike_stations"
    )
    return availability.daily_availability(status_df, stations_df, hold_minutes)


def _status_intervals_sql(unit: str) -> str:
    return f"""{sql.STATUS_READINGS_CTE},
    held AS (
        SELECT *, least(lead(reported_at) OVER (PARTITION BY station_id ORDER BY reported_at),
                        reported_at + INTERVAL 120 MINUTES) AS stop
        FROM readings),
    pieces AS (
        SELECT *, (epoch_us(least(stop, piece + INTERVAL 1 {unit}))
                   - epoch_us(greatest(reported_at, piece))) AS micros
        FROM (SELECT *, unnest(range(date_trunc('{unit}', reported_at), stop, INTERVAL 1 {unit}))
                            AS piece FROM held))"""


STATION_AVAILABILITY_SQL = f"""
WITH {_status_intervals_sql("day")}
SELECT station_id, piece::DATE AS status_date, sum(micros) / 6e7 AS known_minutes,
       sum(IF(bikes_available = 0, micros, 0)) / 6e7 AS empty_minutes,
       sum(IF(docks_available = 0, micros, 0)) / 6e7 AS full_minutes,
       sum(bikes_available::DOUBLE * micros) / sum(micros) AS avg_bikes,
       avg_bikes / IF(capacity > 0, capacity, NULL) AS occupancy
FROM pieces LEFT JOIN bike_stations USING (station_id) GROUP BY 1, 2, capacity"""


def estimate_lost_departures(
    spark: SparkSession, data_dir: str, min_stocked_minutes: float = 60
) -> DataFrame:
    """Estimate the departures each station lost while it had no bikes available."""
    status_df, trips_df = read_tables(spark, data_dir, "station_status", "bike_trips")
    return availability.lost_departures(status_df, trips_df, min_stocked_minutes)


ESTIMATE_LOST_DEPARTURES_SQL = f"""
WITH {_status_intervals_sql("hour")},
slots AS (
    SELECT station_id, sum(stocked) AS stocked, sum(bare) AS bare, sum(served) AS served
    FROM (SELECT station_id, piece, IF(bikes_available > 0, micros, 0) AS stocked,
                 micros - stocked AS bare, 0 AS served FROM pieces
          UNION ALL
          SELECT station_id, started_at, 0, 0, 1 FROM bike_trips JOIN held
            ON station_id = start_station_id AND reported_at <= started_at AND started_at < stop
          WHERE bikes_available > 0)
    GROUP BY station_id, hour(piece), isodow(piece) > 5)
SELECT station_id, sum(stocked) / 6e7 AS stocked_minutes, sum(bare) / 6e7 AS empty_minutes,
       sum(served)::BIGINT AS served_departures,
       sum(IF(stocked >= 36e8, served * bare / stocked, 0)) AS lost_departures
FROM slots GROUP BY station_id"""


def station_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily demand series per station, with lag features for forecasting."""
    return stations.build_demand_features(read_table(spark, data_dir, "bike_trips"))


STATION_DEMAND_FEATURES_SQL = f"""
WITH {sql.DAILY_DEMAND_CTE},
grid AS (
    SELECT station_id, unnest(generate_series(
        min(day), (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY station_id)
SELECT station_id, day AS demand_date, coalesce(trips, 0) AS demand,
       dayofweek(day)::INT + 1 AS day_of_week,
       lag(demand, 1) OVER series AS lag_1, lag(demand, 7) OVER series AS lag_7,
       IF(count(*) OVER earlier = 28, avg(demand) OVER earlier, NULL) AS mean_28
FROM grid LEFT JOIN daily USING (station_id, day)
WINDOW series AS (PARTITION BY station_id ORDER BY day),
       earlier AS (PARTITION BY station_id ORDER BY day
                   ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)"""


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, mean and median duration and return trips per origin-destination pair."""
    return routes.compute_route_statistics(read_table(spark, data_dir, "bike_trips"))


ROUTE_STATISTICS_SQL = f"""
WITH {_ROUTES_CTE}
SELECT start_station_id, end_station_id, count(*) AS trips,
       count(*) FILTER (member_casual = 'member') AS member_trips,
       avg(trip_duration_minutes) AS avg_duration, median(trip_duration_minutes) AS median_duration,
       coalesce(max(back.trips), 0) AS return_trips
FROM bike_trips LEFT JOIN routes back ON origin = end_station_id AND destination = start_station_id
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2"""


def top_destinations(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return each station's ``top_n`` destinations, separately for members and casual riders."""
    trips_df, stations_df = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    return routes.top_destinations(trips_df, stations_df, top_n)


TOP_DESTINATIONS_SQL = """
SELECT start_station_id, member_casual,
       row_number() OVER (origin ORDER BY count(*) DESC, end_station_id)::INT AS place,
       end_station_id, station_name AS end_station_name, count(*) AS trips,
       count(*) / sum(count(*)) OVER origin AS trip_share
FROM bike_trips LEFT JOIN bike_stations ON station_id = end_station_id
WHERE start_station_id != end_station_id AND member_casual IN ('member', 'casual')
GROUP BY start_station_id, member_casual, end_station_id, station_name
WINDOW origin AS (PARTITION BY start_station_id, member_casual)
QUALIFY place <= 3"""


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes by share of all trips, using a bounded-memory sketch."""
    return sketches.find_frequent_routes(read_table(spark, data_dir, "bike_trips"))


BUSY_ROUTES_SQL = f"""
WITH {_ROUTES_CTE}
SELECT origin AS start_station_id, destination AS end_station_id, trips AS estimated_trips,
       sum(trips) OVER ()::BIGINT AS total_trips
FROM routes QUALIFY 500 * trips >= total_trips"""


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by expected bike accumulation under the observed trip flows."""
    return network.flow_rank(read_table(spark, data_dir, "bike_trips"))


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph linking each station to its top destination."""
    return network.find_service_zones(read_table(spark, data_dir, "bike_trips"))


SERVICE_ZONES_SQL = f"""
WITH RECURSIVE {_ROUTES_CTE},
main AS (
    SELECT station_id,
           first(destination ORDER BY trips DESC, destination) FILTER (origin = station_id)
               AS main_destination
    FROM (SELECT *, unnest([origin, destination]) AS station_id
          FROM routes WHERE origin != destination)
    GROUP BY station_id),
links AS (
    SELECT station_id AS here, main_destination AS there FROM main
    UNION SELECT main_destination, station_id FROM main),
reach AS (
    SELECT station_id, station_id AS other FROM main
    UNION SELECT station_id, there FROM reach JOIN links ON here = other AND there IS NOT NULL)
SELECT station_id, main_destination, min(other) AS zone_id, count(*) AS zone_stations
FROM main JOIN reach USING (station_id) GROUP BY ALL"""


def station_usage_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster stations by hourly departure profile and publish the centroids."""
    clustering = cluster_stations(
        read_table(spark, data_dir, "bike_trips"), num_clusters
    )
    publish(clustering.centres, new_scratch_path(spark, "cluster-centres"))
    return clustering.stations
