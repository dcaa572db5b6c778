"""Validation and cleaning of raw trips, with rejection reasons for invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from spokeline import schemas
from spokeline.functions.missing import is_missing, na_to_null
from spokeline.functions.times import calendar_fields, minutes_between, parse_time
from spokeline.operators.frames import with_columns_once

_TEXT_COLUMNS = [
    name
    for name in schemas.TRIP_COLUMNS
    if name not in schemas.TIME_COLUMNS + schemas.COORDINATE_COLUMNS
]

# Columns that :func:`with_validation_columns` adds to raw trips.
VALIDATION_COLUMNS = ("start_time", "end_time", "rejection")


def with_parsed_times(raw: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the raw time strings into ``start_time`` and ``end_time``, or null if parsing fails.

    ``time_formats`` are accepted in addition to the default formats.
    """
    start, end = (parse_time(col(name), time_formats) for name in schemas.TIME_COLUMNS)
    return with_columns_once(raw, {"start_time": start, "end_time": end})


def rejection_conditions() -> dict[str, Column]:
    """Return the rejection conditions for rows from :func:`with_parsed_times`, by priority."""
    return {
        "missing_ride_id": is_missing("ride_id"),
        "bad_start_time": isnull("start_time"),
        "bad_end_time": isnull("end_time"),
        "missing_start_station": is_missing("start_station_id"),
        "missing_end_station": is_missing("end_station_id"),
        "non_positive_duration": col("end_time") <= col("start_time"),
    }


def rejection_reason() -> Column:
    """Return the first matching reason in :func:`rejection_conditions`, or null for a valid row."""
    return coalesce(
        *(
            when(condition, reason)
            for reason, condition in rejection_conditions().items()
        )
    )


def with_validation_columns(
    raw: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Add the parsed timestamps and the ``rejection`` reason, unless all are already present."""
    if set(VALIDATION_COLUMNS) <= set(raw.columns):
        return raw
    return with_parsed_times(raw, time_formats).withColumn(
        "rejection", rejection_reason()
    )


def derived_columns() -> dict[str, Column]:
    """Return the duration and calendar columns derived from a trip's timestamps."""
    duration = minutes_between("started_at", "ended_at")
    return {"trip_duration_minutes": duration, **calendar_fields("started_at")}


def clean_trips(raw: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows with normalised nulls, parsed timestamps and derived columns.

    Rows are validated independently, so this needs no shuffle and supports streaming DataFrames.
    """
    return (
        with_validation_columns(raw, time_formats)
        .filter("rejection IS NULL")
        .withColumns(
            {
                "started_at": col("start_time"),
                "ended_at": col("end_time"),
                **{name: na_to_null(name) for name in _TEXT_COLUMNS},
            }
        )
        .withColumns(derived_columns())
        .selectExpr(*schemas.CLEANED_TRIPS.names)
    )


def rejected_trips(raw: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Return the raw rows that :func:`clean_trips` drops, each with its rejection ``reason``."""
    rejected = with_validation_columns(raw, time_formats).filter(
        "rejection IS NOT NULL"
    )
    return rejected.selectExpr(*schemas.RAW_TRIPS.names, "rejection AS reason")


def has_oversized_text() -> Column:
    """Check whether any string in a cleaned trip exceeds its warehouse length limit; never null."""
    # Byte length is cheap, so characters are only counted when the byte length exceeds the limit.
    checks = " OR ".join(
        f"(octet_length({name}) > {limit} AND length({name}) > {limit})"
        for name, limit in schemas.LENGTH_LIMITS.items()
        if name in _TEXT_COLUMNS
    )
    return expr(f"coalesce({checks}, false)")
