"""Plans that load, validate and repair the warehouse and its related tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from spokeline import schemas
from spokeline.functions.missing import NA_TOKEN_LIST
from spokeline.functions.times import time_literal
from spokeline.jobs import loading, maintenance
from spokeline.jobs.cleaning import CleanedFolder
from spokeline.operators import double_records, load_checks, register, repair
from spokeline.operators.cleaning import clean_trips, derived_columns
from spokeline.plans import sql_fragments as sql
from spokeline.plans.sandbox import (
    RUN_TIME,
    create_quarantine,
    copy_table,
    copy_warehouse,
)
from spokeline.scratch import new_scratch_path
from spokeline.sources.database import Database, DatabaseTable
from spokeline.sources.dataset import read_table, read_tables
from spokeline.sources.landing import ArchivedLandingZone

BACKFILL_MONTH = date(2024, 2, 1)
SUMMARY_CUTOFF = datetime(2024, 6, 1)

_RUN_TIME_SQL = f"TIMESTAMP '{RUN_TIME}'"
_LOAD_METRICS_SQL = """count(ride_id) AS total_trips,
    count(DISTINCT start_station_id) AS unique_start_stations,
    count(DISTINCT end_station_id) AS unique_end_stations,
    avg(trip_duration_minutes) AS avg_duration"""


def check_load_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source files an all-or-nothing load would reject, and why."""
    landing = ArchivedLandingZone(spark, data_dir)
    existing_df = read_table(spark, data_dir, "bike_trips")
    return load_checks.check_files_loadable(
        landing.listing(), clean_trips(landing.trips()), existing_df
    )


CHECK_LOAD_CONSTRAINTS_SQL = f"""
WITH {sql.cleaned()}
SELECT file_name, count(ride_id) AS cleaned_rows,
       count(ride_id) - count(DISTINCT ride_id) AS repeated_rows,
       count(*) FILTER (ride_id IN (SELECT ride_id FROM bike_trips)) AS stored_rows,
       count(*) FILTER ({sql.EXCEEDS_LENGTH_LIMIT}) AS too_long_rows,
       repeated_rows + too_long_rows
           + count(*) FILTER (ride_id IN (SELECT ride_id FROM bike_trips)) = 0 AS loadable
FROM trip_files LEFT JOIN cleaned ON source_file = file_name
WHERE file_name LIKE '%.csv' GROUP BY file_name"""


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's rows by the outcome they would have in a full load."""
    return load_checks.build_delivery_reconciliation(
        *read_tables(spark, data_dir, "raw_trips", "bike_trips")
    )


RECONCILE_DELIVERIES_SQL = f"""
WITH {sql.cleaned()},
fates AS (
    SELECT source_file,
           CASE WHEN too_long THEN 'too_long'
                WHEN row_number() OVER versions > 1 THEN 'repeated'
                WHEN ride_id IN (SELECT ride_id FROM bike_trips) THEN 'stored'
                ELSE 'new' END AS fate
    FROM (SELECT *, {sql.EXCEEDS_LENGTH_LIMIT} AS too_long FROM cleaned)
    WINDOW versions AS (PARTITION BY ride_id, too_long ORDER BY {sql.DEDUPE_ORDER}))
SELECT source_file, delivered_rows, delivered_rows - count(fate) AS rejected_rows,
       count(*) FILTER (fate = 'too_long') AS too_long_rows,
       count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'stored') AS stored_rows,
       count(*) FILTER (fate = 'new') AS new_rows
FROM (SELECT source_file, count(*) AS delivered_rows FROM raw_trips GROUP BY ALL)
LEFT JOIN fates USING (source_file) GROUP BY 1, 2"""


def load_newest_file(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the most recently modified file, all or nothing, and return the warehouse rows."""
    warehouse = copy_warehouse(spark, data_dir)
    loading.load_newest_file(ArchivedLandingZone(spark, data_dir), warehouse, load_time)
    return warehouse.read()


# Excludes id because new rows may be assigned any unused surrogate key.
TRIPS_AFTER_NEWEST_FILE_SQL = f"""
WITH {sql.cleaned()},
newest AS (
    SELECT * FROM cleaned WHERE source_file = (
        SELECT file_name FROM trip_files WHERE file_name LIKE '%.csv'
        ORDER BY modified_at DESC, file_name DESC LIMIT 1))
SELECT * EXCLUDE (id) FROM bike_trips
UNION ALL
SELECT {sql.PARSED_COLUMNS}, {_RUN_TIME_SQL}, {_RUN_TIME_SQL} FROM newest
WHERE (SELECT count(*) = count(DISTINCT ride_id) AND NOT bool_or({sql.EXCEEDS_LENGTH_LIMIT}) FROM newest)
  AND NOT EXISTS (SELECT 1 FROM newest JOIN bike_trips USING (ride_id))"""


def load_new_trips(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert the delivered rides that are not yet in the warehouse and return all its rows."""
    warehouse = copy_warehouse(spark, data_dir)
    cleaned_df = clean_trips(read_table(spark, data_dir, "raw_trips"))
    loading.load_new_trips(cleaned_df, warehouse, create_quarantine(spark), load_time)
    return warehouse.read()


# Excludes id because new rows may be assigned any unused surrogate key.
TRIPS_AFTER_FULL_LOAD_SQL = f"""
WITH {sql.cleaned()}
SELECT * EXCLUDE (id) FROM bike_trips
UNION ALL
SELECT {sql.PARSED_COLUMNS}, {_RUN_TIME_SQL}, {_RUN_TIME_SQL} FROM cleaned ANTI JOIN bike_trips USING (ride_id)
WHERE NOT {sql.EXCEEDS_LENGTH_LIMIT}
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY {sql.DEDUPE_ORDER}) = 1"""


def daily_trip_ingest(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the nightly ingest from raw files to the warehouse and return the day's load summary."""
    return loading.run_daily_ingest(
        read_table(spark, data_dir, "raw_trips"),
        CleanedFolder(spark, new_scratch_path(spark, "cleaned")),
        copy_warehouse(spark, data_dir),
        create_quarantine(spark),
        load_time,
    )


DAILY_TRIP_INGEST_SQL = f"""
SELECT {_LOAD_METRICS_SQL} FROM ({TRIPS_AFTER_FULL_LOAD_SQL}) WHERE created_at::DATE = {_RUN_TIME_SQL}::DATE"""


def upsert_corrected_trips(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert new and corrected rides and return each warehouse row with its merge ``action``."""
    warehouse = copy_warehouse(spark, data_dir)
    cleaned_df = clean_trips(read_table(spark, data_dir, "raw_trips"))
    quarantine = create_quarantine(spark)
    max_existing_id = loading.highest_id(warehouse.read())
    actions_df = loading.merge_corrections(
        cleaned_df, warehouse, quarantine, load_time, max_existing_id
    )
    # Inserted rows can be identified by ID, so only the pre-existing rows need a join.
    merged_df = warehouse.read()
    is_inserted = col("id") > max_existing_id
    inserted_df = merged_df.filter(is_inserted).withColumn("action", lit("inserted"))
    return (
        merged_df.filter(~is_inserted | isnull("id"))
        .join(actions_df.filter("action != 'inserted'"), "ride_id", "left")
        .unionByName(inserted_df)
        .fillna({"action": "untouched"})
        .drop("id")
    )


UPSERT_CORRECTED_TRIPS_SQL = f"""
WITH {sql.cleaned()},
latest AS (
    SELECT * FROM cleaned WHERE NOT {sql.EXCEEDS_LENGTH_LIMIT}
    QUALIFY row_number() OVER (
        PARTITION BY ride_id ORDER BY source_file DESC, {sql.DEDUPE_ORDER}) = 1),
actions AS (
    SELECT ride_id, b.created_at AS first_loaded,
           CASE WHEN b.id IS NULL THEN 'inserted' WHEN l.source_file IS NULL THEN 'untouched'
                WHEN {sql.repeat_template("l.@ IS DISTINCT FROM b.@", schemas.TRIP_COLUMNS[1:], " OR ")}
                THEN 'updated' ELSE 'unchanged' END AS action
    FROM bike_trips b FULL JOIN latest l USING (ride_id))
SELECT {sql.PARSED_COLUMNS}, created_at, updated_at, action
FROM bike_trips JOIN actions USING (ride_id) WHERE action IN ('untouched', 'unchanged')
UNION ALL
SELECT {sql.PARSED_COLUMNS}, IF(action = 'inserted', {_RUN_TIME_SQL}, first_loaded), {_RUN_TIME_SQL}, action
FROM latest JOIN actions USING (ride_id) WHERE action IN ('inserted', 'updated')"""


def validate_daily_load(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Return trip and station counts and mean duration for one load date (default: the latest)."""
    trips_df = read_table(spark, data_dir, "bike_trips")
    return load_checks.summarize_load(
        trips_df, load_date or load_checks.get_latest_load_date(trips_df)
    )


VALIDATE_DAILY_LOAD_SQL = f"""
SELECT (SELECT max(created_at)::DATE FROM bike_trips) AS load_date, {_LOAD_METRICS_SQL}
FROM bike_trips WHERE created_at::DATE = (SELECT max(created_at)::DATE FROM bike_trips)"""


def load_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily load metrics and late row counts, flagging missing and anomalous loads."""
    return load_checks.build_load_history(read_table(spark, data_dir, "bike_trips"))


LOAD_VOLUME_HISTORY_SQL = f"""
WITH {sql.calendar("created_at")},
nights AS (
    SELECT day AS load_date, {_LOAD_METRICS_SQL},
           count(*) FILTER (day - ended_at::DATE > 1) AS late_trips
    FROM calendar LEFT JOIN bike_trips ON created_at::DATE = day GROUP BY day),
compared AS (
    SELECT *, IF(count(*) OVER earlier = 14, median(total_trips) OVER earlier, NULL) AS usual_trips
    FROM nights WINDOW earlier AS (ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN total_trips = 0 THEN 'missing' WHEN total_trips < usual_trips / 2 THEN 'low'
               WHEN total_trips > usual_trips * 2 THEN 'high' ELSE 'ok' END AS status
FROM compared"""


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored trips with cleaning rule violations, inconsistent values or unknown stations."""
    trips_df, stations_df = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    return load_checks.audit_trips(trips_df, stations_df)


AUDIT_WAREHOUSE_SQL = f"""
SELECT ride_id, 'missing_value' AS problem, id FROM bike_trips
WHERE started_at IS NULL OR ended_at IS NULL OR start_station_id IS NULL
   OR end_station_id IS NULL OR trip_duration_minutes IS NULL
UNION ALL
SELECT ride_id, 'non_positive_duration', id FROM bike_trips
WHERE ended_at <= started_at OR trip_duration_minutes <= 0
UNION ALL
SELECT ride_id, 'duration_mismatch', id FROM bike_trips
WHERE abs(trip_duration_minutes - {sql.DURATION_MINUTES}) > 0.001
UNION ALL
SELECT ride_id, 'calendar_mismatch', id FROM bike_trips
WHERE started_at IS NOT NULL AND (day_of_week IS DISTINCT FROM dayname(started_at)
   OR {sql.repeat_template("@ IS DISTINCT FROM @(started_at)", ("hour", "month", "year"), " OR ")})
UNION ALL
SELECT ride_id, 'unknown_station', id FROM bike_trips
WHERE start_station_id IS NOT NULL
      AND start_station_id NOT IN (SELECT station_id FROM bike_stations)
   OR end_station_id IS NOT NULL
      AND end_station_id NOT IN (SELECT station_id FROM bike_stations)"""


def double_recorded_trips(
    spark: SparkSession, data_dir: str, tolerance_seconds: float = 5
) -> DataFrame:
    """Find stored trips that are likely duplicates of an earlier trip with a different ride ID."""
    trips_df = read_table(spark, data_dir, "bike_trips")
    return double_records.double_recorded_trips(trips_df, tolerance_seconds)


DOUBLE_RECORDED_TRIPS_SQL = """
SELECT later.ride_id,
       first(earlier.ride_id ORDER BY earlier.started_at, earlier.ride_id) AS duplicate_of,
       count(*) AS earlier_matches, start_station_id, later.started_at
FROM bike_trips later
JOIN bike_trips earlier USING (start_station_id, end_station_id, rideable_type)
WHERE abs(epoch_us(later.started_at) - epoch_us(earlier.started_at)) <= 5000000
  AND abs(epoch_us(later.ended_at) - epoch_us(earlier.ended_at)) <= 5000000
  AND (earlier.started_at, earlier.ride_id) < (later.started_at, later.ride_id)
GROUP BY ALL"""


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip coordinates and distances, filling missing values from the station registry."""
    trips_df, stations_df = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    return repair.fill_coordinates(trips_df, stations_df)


_COORDINATE_SOURCE_SQL = """CASE WHEN @_lat + @_lng IS NOT NULL AND (@_lat != 0 OR @_lng != 0) THEN 'trip'
    WHEN @_place.latitude + @_place.longitude IS NOT NULL THEN 'register' ELSE 'missing' END"""
_FILLED_COORDINATES_SQL = f"""
    CASE {_COORDINATE_SOURCE_SQL} WHEN 'trip' THEN @_lat
         WHEN 'register' THEN @_place.latitude END AS @_lat,
    CASE {_COORDINATE_SOURCE_SQL} WHEN 'trip' THEN @_lng
         WHEN 'register' THEN @_place.longitude END AS @_lng"""

FILL_MISSING_COORDINATES_SQL = f"""
SELECT *, {sql.DISTANCE} AS distance FROM (
    SELECT ride_id, {sql.repeat_template(_FILLED_COORDINATES_SQL, repair.SIDES)},
           {sql.repeat_template(_COORDINATE_SOURCE_SQL + " AS @_source", repair.SIDES)}
    FROM bike_trips
    LEFT JOIN bike_stations start_place ON start_place.station_id = start_station_id
    LEFT JOIN bike_stations end_place ON end_place.station_id = end_station_id)"""


def backfill_month(
    spark: SparkSession, data_dir: str, month: date = BACKFILL_MONTH
) -> DataFrame:
    """Backfill one month and return the warehouse's keys, timestamps and derived columns."""
    warehouse = copy_warehouse(spark, data_dir)
    maintenance.backfill_month(warehouse, month, create_quarantine(spark))
    return warehouse.read().select(
        "id", "ride_id", *schemas.TIME_COLUMNS, *derived_columns()
    )


BACKFILL_MONTH_SQL = f"""
SELECT id, ride_id, started_at, ended_at, trip_duration_minutes, hour, day_of_week, month, year
FROM bike_trips WHERE date_trunc('month', started_at) IS DISTINCT FROM DATE '{BACKFILL_MONTH}'
UNION ALL
SELECT id, ride_id, started_at, ended_at, {sql.DURATION_MINUTES}, hour(started_at)::INT, dayname(started_at),
       month(started_at)::INT, year(started_at)::INT
FROM bike_trips WHERE date_trunc('month', started_at) = DATE '{BACKFILL_MONTH}'
 AND ended_at > started_at AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL"""


def upsert_station_register(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert new and renamed stations from the raw trips and return the station registry."""
    stations_table = copy_table(spark, data_dir, "bike_stations")
    return maintenance.upsert_station_registry(
        stations_table, read_table(spark, data_dir, "raw_trips"), run_time
    )


_STATION_OBSERVATIONS_SQL = f"""
    SELECT @_station_id AS station_id, @_station_name AS name,
           @_lat AS lat, @_lng AS lng, source_file
    FROM raw_trips
    WHERE @_station_id NOT IN ({NA_TOKEN_LIST}) AND @_station_name NOT IN ({NA_TOKEN_LIST})"""

UPSERT_STATION_REGISTER_SQL = f"""
WITH sightings AS ({sql.repeat_template(_STATION_OBSERVATIONS_SQL, repair.SIDES, " UNION ALL ")}),
names AS (
    SELECT station_id, first(name ORDER BY source_file DESC, seen DESC, name) AS name
    FROM (SELECT station_id, name, source_file, count(*) AS seen FROM sightings GROUP BY ALL)
    GROUP BY station_id),
places AS (SELECT station_id, median(lat) AS lat, median(lng) AS lng FROM sightings GROUP BY ALL)
SELECT station_id, coalesce(name, station_name) AS station_name, latitude, longitude, capacity,
       created_at, IF(renamed, {_RUN_TIME_SQL}, updated_at) AS updated_at,
       IF(renamed, 'updated', 'unchanged') AS action
FROM (SELECT *, name IS NOT NULL AND name IS DISTINCT FROM station_name AS renamed
      FROM bike_stations LEFT JOIN names USING (station_id))
UNION ALL
SELECT station_id, name, lat, lng, NULL, {_RUN_TIME_SQL}, {_RUN_TIME_SQL}, 'inserted'
FROM names JOIN places USING (station_id) ANTI JOIN bike_stations USING (station_id)"""


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name history, with validity ranges at month granularity."""
    return register.build_name_history(read_table(spark, data_dir, "bike_trips"))


STATION_NAME_HISTORY_SQL = """
WITH mentions AS (
    SELECT unnest([start_station_id, end_station_id]) AS station_id,
           unnest([start_station_name, end_station_name]) AS station_name,
           date_trunc('month', started_at)::DATE AS valid_from
    FROM bike_trips WHERE started_at IS NOT NULL),
monthly AS (
    SELECT station_id, station_name, valid_from FROM mentions
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY station_id, valid_from ORDER BY count(*) DESC, station_name) = 1),
changes AS (
    SELECT * FROM monthly QUALIFY station_name IS DISTINCT FROM
        lag(station_name) OVER (PARTITION BY station_id ORDER BY valid_from))
SELECT *, (SELECT min(valid_from) FROM changes later
           WHERE later.station_id = c.station_id AND later.valid_from > c.valid_from) AS valid_until
FROM changes c"""


def misplaced_stations(
    spark: SparkSession, data_dir: str, tolerance_km: float = 0.2
) -> DataFrame:
    """Return the distance between each station's registered and trip-reported locations."""
    stations_df, trips_df = read_tables(spark, data_dir, "bike_stations", "bike_trips")
    return register.check_station_locations(stations_df, trips_df, tolerance_km)


MISPLACED_STATIONS_SQL = """
WITH reported AS (
    SELECT station_id, median(lat) AS reported_lat, median(lng) AS reported_lng
    FROM (SELECT unnest([start_station_id, end_station_id]) AS station_id,
                 unnest([start_lat, end_lat]) AS lat, unnest([start_lng, end_lng]) AS lng
          FROM bike_trips)
    WHERE abs(lat) + abs(lng) > 0 GROUP BY station_id)
SELECT station_id, latitude, longitude, reported_lat, reported_lng,
       111 * sqrt(pow(reported_lat - latitude, 2) + pow(reported_lng - longitude, 2)) AS offset_km,
       offset_km > 0.2 AS is_misplaced
FROM bike_stations LEFT JOIN reported USING (station_id)"""


def refresh_station_day_summary(
    spark: SparkSession, data_dir: str, cutoff: datetime = SUMMARY_CUTOFF
) -> DataFrame:
    """Aggregate the trips loaded before ``cutoff``, then merge the rest as an incremental load."""
    trips_df = read_table(spark, data_dir, "bike_trips")
    is_new = col("created_at") >= time_literal(cutoff)
    summary = maintenance.StationDaySummary(
        spark, new_scratch_path(spark, "station-days")
    )
    summary.refresh(trips_df.filter(isnull("created_at") | ~is_new), f"before {cutoff}")
    summary.refresh(trips_df.filter(is_new), f"from {cutoff}")
    return summary.report(f"from {cutoff}")


REFRESH_STATION_DAY_SUMMARY_SQL = f"""
SELECT start_station_id, started_at::DATE AS trip_date, count(*) AS trips, {sql.RIDER_COUNTS},
       avg(trip_duration_minutes) AS avg_duration, max(trip_duration_minutes) AS max_duration,
       CASE count(*) FILTER (created_at >= '{SUMMARY_CUTOFF}')
            WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
FROM bike_trips WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1, 2"""


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the feature table to a database and read it back over parallel connections.

    ``database`` defaults to an embedded database, which only a local session can access.
    """
    rides_df = read_table(spark, data_dir, "processed_rides")
    database = database or Database.embedded(spark)
    partition_columns = schemas.CALENDAR_FEATURES
    table = DatabaseTable(
        spark, database, "processed_rides", rides_df.schema, partition_columns
    )
    table.open().append(rides_df)
    return table.read()


DATABASE_ROUND_TRIP_SQL = "SELECT * FROM processed_rides"
