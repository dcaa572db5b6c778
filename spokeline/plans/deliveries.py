"""Ingestion, validation and cleaning of delivered trip files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokeline import schemas
from spokeline.functions.missing import NA_TOKEN_LIST
from spokeline.jobs.cleaning import CleanedFolder, clean_folder
from spokeline.jobs.reporting import estimate_distinct_counts
from spokeline.operators import duplicates, quality, repair
from spokeline.operators.cleaning import clean_trips
from spokeline.operators.csv_records import numbered_lines_as_text, parse_trip_files
from spokeline.plans import sql_fragments as sql
from spokeline.plans.sandbox import create_quarantine
from spokeline.scratch import new_scratch_path
from spokeline.sources.dataset import read_table, read_tables
from spokeline.sources.landing import ArchivedLandingZone, CsvLandingZone
from spokeline.sources.parquet_table import publish
from spokeline.streaming.replay import Replay

FIRST_RUN_TIME = datetime(2025, 1, 1)


def read_trip_csv(
    spark: SparkSession, data_dir: str, by_header: bool = False
) -> DataFrame:
    """Read valid records from CSV files with the standard header and quarantine the rest."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    parsed = parse_trip_files(numbered_lines_as_text(lines), by_header)
    create_quarantine(spark).keep_unreadable(parsed)
    return parsed.trips


def read_trip_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid CSV records by column name, allowing any order and missing optional columns."""
    return read_trip_csv(spark, data_dir, by_header=True)


def _csv_records_sql(header_predicate: str) -> str:
    field_pattern = '("([^"]|"")*"|[^",][^,]*|)'
    value_template = sql.null_if_missing("fields[list_position(names, '@')]") + " AS @"
    is_valid_coordinate = r"""(@ IS NULL OR regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         AND isfinite(TRY_CAST(@ AS DOUBLE)))"""
    return f"""
    WITH split AS (
        SELECT file_name, line_no,
               [IF(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), f)
                FOR f IN regexp_extract_all(line, '{field_pattern},', 1)] AS fields
        FROM (SELECT *, IF(line_no = 1 AND starts_with(line_text, chr(65279)),
                           substr(line_text, 2), line_text) || ',' AS line FROM trip_csv_lines)
        WHERE line_text != '' AND regexp_full_match(line, '({field_pattern},)*')),
    headers AS (
        SELECT file_name, [lower(f) FOR f IN fields] AS names FROM split WHERE line_no = 1),
    records AS (
        SELECT {sql.repeat_template(value_template, schemas.TRIP_COLUMNS)}, file_name AS source_file
        FROM split JOIN headers USING (file_name)
        WHERE line_no > 1 AND len(fields) = len(names) AND {header_predicate})
    SELECT * REPLACE ({sql.repeat_template("TRY_CAST(@ AS DOUBLE) AS @", schemas.COORDINATE_COLUMNS)})
    FROM records WHERE {sql.repeat_template(is_valid_coordinate, schemas.COORDINATE_COLUMNS, " AND ")}"""


READ_TRIP_CSV_SQL = _csv_records_sql(f"names = {list(schemas.TRIP_COLUMNS)}")
READ_TRIP_CSV_BY_HEADER_SQL = _csv_records_sql(
    f"list_has_all(names, {list(schemas.REQUIRED_COLUMNS)})"
)


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its matching format and parsed value."""
    return quality.time_formats(read_table(spark, data_dir, "raw_trips"))


PARSE_TRIP_TIMES_SQL = f"WITH {sql.parsed_times_cte()} SELECT * FROM times"


def clean_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned output for each source file and return all cleaned rows."""
    cleaned_folder = CleanedFolder(spark, new_scratch_path(spark, "cleaned"))
    cleaned_folder.write(read_table(spark, data_dir, "raw_trips"))
    return cleaned_folder.read()


CLEAN_TRIP_FILES_SQL = f"WITH {sql.cleaned()} SELECT * FROM cleaned"


def clean_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived CSV files into a landing zone, clean them and return all cleaned rows."""
    replay = Replay.as_text(read_table(spark, data_dir, "trip_csv_lines"))
    replay.deliver()
    cleaned_folder = CleanedFolder(spark, new_scratch_path(spark, "cleaned"))
    clean_folder(
        CsvLandingZone(spark, replay.landing, create_quarantine(spark)), cleaned_folder
    )
    return cleaned_folder.read()


CLEAN_CSV_FOLDER_SQL = f"""
WITH csv_trips AS ({READ_TRIP_CSV_BY_HEADER_SQL}), {sql.cleaned("csv_trips")}
SELECT * FROM cleaned WHERE source_file LIKE '%.csv'
"""


def reprocess_changed_files(
    spark: SparkSession, data_dir: str, first_run_time: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Clean files older than ``first_run_time``, then the rest incrementally; list the outputs."""
    landing = ArchivedLandingZone(spark, data_dir)
    cleaned_folder = CleanedFolder(spark, new_scratch_path(spark, "cleaned"))
    cleaned_folder.refresh(landing, modified_before=first_run_time)
    cleaned_folder.refresh(landing)
    return cleaned_folder.inventory()


REPROCESS_CHANGED_FILES_SQL = f"""
WITH {sql.cleaned()}
SELECT file_name, modified_at, IF(modified_at < '{FIRST_RUN_TIME}', 1, 2) AS written_in_run,
       count(ride_id) AS cleaned_rows, coalesce(sum(trip_duration_minutes), 0) AS total_minutes
FROM trip_files LEFT JOIN cleaned ON source_file = file_name
WHERE file_name LIKE '%.csv' GROUP BY ALL"""


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows dropped by cleaning and return them with their rejection reasons."""
    quarantine = create_quarantine(spark)
    quarantine.keep_rejected(read_table(spark, data_dir, "raw_trips"))
    return quarantine.rejected_trips.read()


QUARANTINE_REJECTED_TRIPS_SQL = f"""
WITH {sql.timed_trips_cte()}
SELECT {sql.TRIP_COLUMNS}, source_file,
       CASE WHEN {sql.null_if_missing("ride_id")} IS NULL THEN 'missing_ride_id'
            WHEN start_time IS NULL THEN 'bad_start_time'
            WHEN end_time IS NULL THEN 'bad_end_time'
            WHEN {sql.null_if_missing("start_station_id")} IS NULL THEN 'missing_start_station'
            WHEN {sql.null_if_missing("end_station_id")} IS NULL THEN 'missing_end_station'
            WHEN end_time <= start_time THEN 'non_positive_duration' END AS reason
FROM timed WHERE reason IS NOT NULL"""


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, missing-value tokens, distinct values and lengths."""
    return quality.profile_columns(read_table(spark, data_dir, "raw_trips"))


def _column_profile_sql(name: str) -> str:
    is_text = name not in schemas.COORDINATE_COLUMNS
    value_expr = sql.null_if_missing(name) if is_text else name
    length_expr = f"length({value_expr})" if is_text else "NULL::INT"
    is_na_token = f"{name} IN ({NA_TOKEN_LIST})" if is_text else "false"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
           count(*) FILTER ({is_na_token}) AS token_rows, count(DISTINCT {value_expr}) AS distinct_values,
           max({length_expr})::INT AS max_length,
           count(*) FILTER ({length_expr} > {schemas.LENGTH_LIMITS.get(name, "NULL")}) AS too_long_rows
    FROM raw_trips"""


PROFILE_TRIP_COLUMNS_SQL = " UNION ALL ".join(
    map(_column_profile_sql, schemas.TRIP_COLUMNS)
)


def trip_quality_gate(
    spark: SparkSession,
    data_dir: str,
    min_clean_percent: float = quality.MIN_CLEAN_PERCENT,
) -> DataFrame:
    """Write and return a data quality report with a pass/fail result for each source file."""
    report = quality.evaluate_quality_gate(
        read_table(spark, data_dir, "raw_trips"), min_clean_percent
    )
    return publish(report, new_scratch_path(spark, "quality"))


TRIP_QUALITY_GATE_SQL = f"""
WITH {sql.cleaned()},
faults AS (
    SELECT source_file, count(*) AS total_rows, count(*) - count(ride) AS missing_ride_id,
           count(*) FILTER (start_time IS NULL OR end_time IS NULL) AS bad_time,
           count(*) FILTER ({sql.null_if_missing("start_station_id")} IS NULL
                            OR {sql.null_if_missing("end_station_id")} IS NULL) AS missing_station,
           count(*) - count(start_lat + start_lng + end_lat + end_lng) AS missing_coordinates,
           count(*) FILTER (end_time <= start_time) AS non_positive_duration,
           count(*) - count(*) FILTER (member_casual IN ('member', 'casual')) AS unknown_rider_type,
           count(ride) - count(DISTINCT ride) AS repeated_ride_id
    FROM (SELECT *, {sql.null_if_missing("ride_id")} AS ride FROM timed) GROUP BY source_file)
SELECT faults.*, coalesce(kept, 0) AS clean_rows, clean_rows * 100 >= total_rows * 80 AS passed
FROM faults
LEFT JOIN (SELECT source_file, count(*) AS kept FROM cleaned GROUP BY ALL) USING (source_file)"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by days late, with the cumulative share a watermark of that delay would accept."""
    return quality.profile_lateness(read_table(spark, data_dir, "raw_trips"))


DELIVERY_LATENESS_SQL = f"""
WITH {sql.timed_trips_cte()},
delays AS (
    SELECT (SELECT epoch_us(max(start_time)) FROM timed e WHERE e.source_file < l.source_file)
           - epoch_us(start_time) AS micros
    FROM timed l WHERE start_time IS NOT NULL)
SELECT greatest(ceil(micros / 864e8), 0)::BIGINT AS days_late, count(*) AS trips,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_within
FROM delays GROUP BY 1
UNION ALL
SELECT NULL, count(*), NULL FROM timed WHERE start_time IS NULL HAVING count(*) > 0"""


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate cleaned trips by ride ID, adding each ride's copy count."""
    return duplicates.one_row_per_ride(
        clean_trips(read_table(spark, data_dir, "raw_trips"))
    )


DEDUPE_TRIPS_SQL = f"""
WITH {sql.cleaned()}
SELECT *, count(*) OVER (PARTITION BY ride_id) AS copies FROM cleaned
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY {sql.DEDUPE_ORDER}) = 1"""


def repeated_ride_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ride IDs, distinguishing exact duplicates from conflicting versions."""
    return duplicates.repeated_rides(read_table(spark, data_dir, "raw_trips"))


REPEATED_RIDE_REPORT_SQL = f"""
SELECT ride_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT row({sql.TRIP_COLUMNS})) AS versions,
       min(source_file) AS first_file, max(source_file) AS last_file,
       concat_ws(',', {sql.repeat_template("IF(count(DISTINCT [@]) > 1, '@', NULL)", schemas.TRIP_COLUMNS)})
           AS differing_columns
FROM raw_trips WHERE ride_id NOT IN ({NA_TOKEN_LIST}) GROUP BY ride_id HAVING count(*) > 1"""


def fill_missing_stations(
    spark: SparkSession, data_dir: str, radius_km: float = 0.2
) -> DataFrame:
    """Find the nearest registered station for each trip start or end that has no station ID."""
    raw_trips, stations = read_tables(spark, data_dir, "raw_trips", "bike_stations")
    return repair.find_nearest_stations(raw_trips, stations, radius_km)


FILL_MISSING_STATIONS_SQL = f"""
WITH loose_ends AS (
    SELECT ride_id, source_file, 'start' AS side, start_lat AS lat, start_lng AS lng
    FROM raw_trips WHERE {sql.null_if_missing("start_station_id")} IS NULL
    UNION ALL
    SELECT ride_id, source_file, 'end', end_lat, end_lng
    FROM raw_trips WHERE {sql.null_if_missing("end_station_id")} IS NULL),
nearest AS (
    SELECT lat, lng, station_id, station_name,
           111 * sqrt(pow(latitude - lat, 2) + pow(longitude - lng, 2)) AS distance_km
    FROM (SELECT DISTINCT lat, lng FROM loose_ends)
    JOIN bike_stations ON 111 * sqrt(pow(latitude - lat, 2) + pow(longitude - lng, 2)) <= 0.2
    QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY distance_km, station_id) = 1)
SELECT loose_ends.*, station_id, station_name, distance_km
FROM loose_ends LEFT JOIN nearest USING (lat, lng)"""


def approx_delivery_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ride and route counts, both per file and cumulatively."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    return estimate_distinct_counts(raw_trips, new_scratch_path(spark, "sketches"))
