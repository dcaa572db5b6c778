"""Schemas for every table that the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Merge schemas and extra columns. A duplicate name keeps its first position and last type."""
    column_types = {
        field.name: field.dataType for schema in parts for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The thirteen columns of a source trip file, in file order.
TRIP = build_schema(
    ride_id=TEXT,
    rideable_type=TEXT,
    started_at=TEXT,
    ended_at=TEXT,
    start_station_name=TEXT,
    start_station_id=TEXT,
    end_station_name=TEXT,
    end_station_id=TEXT,
    start_lat=DOUBLE,
    start_lng=DOUBLE,
    end_lat=DOUBLE,
    end_lng=DOUBLE,
    member_casual=TEXT,
)
TRIP_COLUMNS = tuple(TRIP.names)
TIME_COLUMNS = ("started_at", "ended_at")
COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")
ROUTE_COLUMNS = ("start_station_id", "end_station_id")

# A trip is invalid if any of these values is missing.
REQUIRED_COLUMNS = (
    "ride_id",
    "started_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
)

# Maximum lengths of the warehouse's string columns, in characters.
LENGTH_LIMITS = {
    "ride_id": 255,
    "rideable_type": 50,
    "start_station_name": 255,
    "start_station_id": 100,
    "end_station_name": 255,
    "end_station_id": 100,
    "member_casual": 20,
    "day_of_week": 20,
}

# These values are mostly unique. Attempting Parquet dictionary encoding nearly doubles write time.
_HIGH_CARDINALITY_COLUMNS = (
    "id",
    "ride_id",
    *TIME_COLUMNS,
    *COORDINATE_COLUMNS,
    "trip_duration_minutes",
    "distance",
)
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in _HIGH_CARDINALITY_COLUMNS
}

# Input features of the duration model, in feature vector order.
CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "month")
FEATURES = (*CALENDAR_FEATURES, "distance")

PARSED_TRIP = build_schema(
    TRIP,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    trip_duration_minutes=DOUBLE,
    hour=INT,
    day_of_week=TEXT,
    month=INT,
    year=INT,
)
AUDIT_TIMESTAMPS = build_schema(created_at=TIMESTAMP, updated_at=TIMESTAMP)

TRIP_FILES = build_schema(file_name=TEXT, modified_at=TIMESTAMP)
TRIP_CSV_LINES = build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)
RAW_TRIPS = build_schema(TRIP, source_file=TEXT)
CLEANED_TRIPS = build_schema(PARSED_TRIP, source_file=TEXT)
BIKE_TRIPS = build_schema(build_schema(id=BIGINT), PARSED_TRIP, AUDIT_TIMESTAMPS)

BIKE_STATIONS = build_schema(
    build_schema(
        station_id=TEXT,
        station_name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        capacity=INT,
    ),
    AUDIT_TIMESTAMPS,
)
PROCESSED_RIDES = build_schema(
    ride_id=TEXT,
    start_station_id=TEXT,
    end_station_id=TEXT,
    hour_of_day=INT,
    day_of_week=INT,
    month=INT,
    distance=DOUBLE,
    ride_duration=DOUBLE,
)
DURATION_MODEL = build_schema(
    node_id=BIGINT,
    tree_id=BIGINT,
    node_depth=INT,
    is_leaf=BOOLEAN,
    feature=TEXT,
    feature_std=DOUBLE,
    threshold=DOUBLE,
    left_id=BIGINT,
    right_id=BIGINT,
    node_value=DOUBLE,
)

# Columns written by every scoring job. Live scoring adds the columns that its views need, so a
# table shared by batch and live scoring includes those too.
PREDICTIONS = build_schema(
    ride_id=TEXT,
    start_station_id=TEXT,
    end_station_id=TEXT,
    ride_duration=DOUBLE,
    predicted_duration=DOUBLE,
)
RIDE_PREDICTIONS = build_schema(
    PREDICTIONS,
    start_station_name=TEXT,
    member_casual=TEXT,
    processing_timestamp=TIMESTAMP,
)
LIVE_PREDICTIONS = build_schema(
    RIDE_PREDICTIONS,
    prediction_timestamp=TIMESTAMP,
    hour_of_day=INT,
    day_of_week=INT,
    month=INT,
    distance=DOUBLE,
)

DEMAND_FORECASTS = build_schema(
    forecast_id=TEXT,
    station_id=TEXT,
    forecast_date=DATE,
    predicted_demand=DOUBLE,
    confidence_lower=DOUBLE,
    confidence_upper=DOUBLE,
    model_version=TEXT,
    created_at=TIMESTAMP,
)

ARCHIVED_TRIPS = build_schema(
    trip_id=BIGINT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    start_station_id=TEXT,
    end_station_id=TEXT,
)
STATION_STATUS = build_schema(
    report_id=BIGINT,
    station_id=TEXT,
    reported_at=TIMESTAMP,
    bikes_available=INT,
    docks_available=INT,
)

# Schemas of the tables in a dataset directory, keyed by table name.
DATASET_TABLES = {
    "raw_trips": RAW_TRIPS,
    "trip_files": TRIP_FILES,
    "trip_csv_lines": TRIP_CSV_LINES,
    "bike_trips": BIKE_TRIPS,
    "bike_stations": BIKE_STATIONS,
    "processed_rides": PROCESSED_RIDES,
    "duration_model": DURATION_MODEL,
    "ride_predictions": RIDE_PREDICTIONS,
    "demand_forecasts": DEMAND_FORECASTS,
    "archived_trips": ARCHIVED_TRIPS,
    "station_status": STATION_STATUS,
}
