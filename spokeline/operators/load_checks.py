"""Data quality checks run before and after warehouse loads."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile,
    to_date,
    when,
)

from spokeline import schemas
from spokeline.functions.measures import mean_duration, row_count
from spokeline.functions.missing import any_null
from spokeline.functions.times import calendar_fields, is_between, minutes_between
from spokeline.operators.cleaning import clean_trips, has_oversized_text
from spokeline.operators.duplicates import preferred_version_per_ride
from spokeline.operators.frames import fill_date_gaps

# An atomic load rejects a file if any of these counts is non-zero.
VIOLATION_COLUMNS = ("repeated_rows", "stored_rows", "too_long_rows")

VOLUME_BASELINE_DAYS = 14
DURATION_TOLERANCE_MINUTES = 0.001


def count_constraint_violations(cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """Count cleaned rows and warehouse constraint violations per ``source_file``."""
    ride_counts = cleaned.groupBy("source_file", "ride_id").agg(
        row_count("copies"), count_if(has_oversized_text()).alias("too_long")
    )
    return (
        ride_counts.join(
            stored.selectExpr("ride_id", "true AS is_stored"), "ride_id", "left"
        )
        .groupBy("source_file")
        .agg(
            F.sum("copies").alias("cleaned_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            F.sum(when(col("is_stored"), col("copies")).otherwise(0)).alias(
                "stored_rows"
            ),
            F.sum("too_long").alias("too_long_rows"),
        )
    )


def check_files_loadable(
    listing: DataFrame, cleaned: DataFrame, stored: DataFrame
) -> DataFrame:
    """Check whether an atomic load would accept each listed file on its own."""
    violations = count_constraint_violations(cleaned, stored).withColumnRenamed(
        "source_file", "file_name"
    )
    file_counts = (
        listing.select("file_name").join(violations, "file_name", "left").fillna(0)
    )
    return file_counts.withColumn("loadable", greatest(*VIOLATION_COLUMNS) == 0)


def build_delivery_reconciliation(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each file's rows by the outcome they would have if all new rides were loaded.

    A row is rejected by cleaning, too long, a duplicate (another version of its ride is preferred),
    already stored, or new. The five counts add up to ``delivered_rows``.
    """
    cleaned = clean_trips(raw)
    deduplicated = preferred_version_per_ride(cleaned.filter(~has_oversized_text()))
    raw_counts = raw.groupBy("source_file").agg(row_count("delivered_rows"))
    cleaned_counts = cleaned.groupBy("source_file").agg(
        row_count("cleaned_rows"), count_if(has_oversized_text()).alias("too_long_rows")
    )
    deduplicated_counts = (
        deduplicated.join(
            stored.selectExpr("ride_id", "true AS is_stored"), "ride_id", "left"
        )
        .groupBy("source_file")
        .agg(row_count("chosen_rows"), count("is_stored").alias("stored_rows"))
    )
    counts = raw_counts.join(cleaned_counts, "source_file", "left").join(
        deduplicated_counts, "source_file", "left"
    )
    return counts.fillna(0).selectExpr(
        "source_file",
        "delivered_rows",
        "delivered_rows - cleaned_rows AS rejected_rows",
        "too_long_rows",
        "cleaned_rows - too_long_rows - chosen_rows AS repeated_rows",
        "stored_rows",
        "chosen_rows - stored_rows AS new_rows",
    )


def find_unloaded_rides(cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """Return loadable rides that are missing from the warehouse or stored more than once."""
    loadable_ids = cleaned.filter(~has_oversized_text()).select("ride_id").distinct()
    return (
        loadable_ids.join(
            stored.selectExpr("ride_id", "true AS is_stored"), "ride_id", "left"
        )
        .groupBy("ride_id")
        .agg(count("is_stored").alias("stored_rows"))
        .filter("stored_rows != 1")
    )


def get_latest_load_date(trips: DataFrame) -> date | None:
    """Return the date of the latest load, or None if nothing has been loaded."""
    return trips.agg(to_date(F.max("created_at"))).first()[0]


def filter_by_load_date(trips: DataFrame, load_date: date | None) -> DataFrame:
    """Return the rows loaded on ``load_date``, or an empty DataFrame if it is None."""
    if load_date is None:
        return trips.limit(0)
    # A range predicate, unlike a filter on the date part, is pushed down to the files or database.
    return trips.filter(
        is_between("created_at", load_date, load_date + timedelta(days=1))
    )


def summarize_load(trips: DataFrame, load_date: date | None) -> DataFrame:
    """Return one row with the trip count, station counts and mean duration for a load date."""
    metrics = filter_by_load_date(trips, load_date).agg(*_load_metrics())
    return metrics.select(lit(load_date).cast("date").alias("load_date"), "*")


def build_load_history(trips: DataFrame) -> DataFrame:
    """Compute metrics per nightly load, flagging missing loads and unusually low or high volume."""
    is_late = datediff("created_at", "ended_at") > 1
    daily_loads = (
        trips.dropna(subset="created_at")
        .groupBy(to_date("created_at").alias("load_date"))
        .agg(*_load_metrics(), count_if(is_late).alias("late_trips"))
    )
    fill_values = dict.fromkeys(daily_loads.columns[1:], 0) | {"avg_duration": None}
    # There is only one row per date, so an unpartitioned window is safe.
    baseline_window = Window.orderBy("load_date").rowsBetween(-VOLUME_BASELINE_DAYS, -1)
    has_history = count("total_trips").over(baseline_window) == VOLUME_BASELINE_DAYS
    total = col("total_trips")
    baseline = col("usual_trips")
    status = when(total == 0, "missing").when(total < baseline / 2, "low")
    return (
        fill_date_gaps(daily_loads, "load_date", fill_values)
        .withColumn(
            "usual_trips",
            when(has_history, percentile(total, 0.5).over(baseline_window)),
        )
        .withColumn("status", status.when(total > baseline * 2, "high").otherwise("ok"))
    )


def audit_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Run data quality checks on stored trips, returning one row per trip and ``problem``."""
    unknown_station = lit(False)
    for column in schemas.ROUTE_COLUMNS:
        station_lookup = stations.selectExpr(
            f"station_id AS {column}", f"true AS {column}_listed"
        )
        trips = trips.join(station_lookup, column, "left")
        unknown_station |= isnotnull(column) & isnull(f"{column}_listed")

    calendar_mismatch = lit(False)
    for name, expected in calendar_fields("started_at").items():
        calendar_mismatch |= ~col(name).eqNullSafe(expected)

    duration = col("trip_duration_minutes")
    deviation = F.abs(duration - minutes_between("started_at", "ended_at"))
    checks = {
        "missing_value": any_null(*schemas.REQUIRED_COLUMNS, "trip_duration_minutes"),
        "non_positive_duration": (col("ended_at") <= col("started_at"))
        | (duration <= 0),
        "duration_mismatch": deviation > DURATION_TOLERANCE_MINUTES,
        "calendar_mismatch": isnotnull("started_at") & calendar_mismatch,
        "unknown_station": unknown_station,
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    return trips.select(
        "ride_id", explode(failed_checks).alias("problem"), "id"
    ).dropna(subset="problem")


def _load_metrics() -> list[Column]:
    return [
        row_count("total_trips"),
        count_distinct("start_station_id").alias("unique_start_stations"),
        count_distinct("end_station_id").alias("unique_end_stations"),
        mean_duration(),
    ]
