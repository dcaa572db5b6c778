"""Data quality reports for raw trip data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from spokeline import schemas
from spokeline.functions.measures import RIDER_TYPES, row_count
from spokeline.functions.missing import any_null, is_na_token, na_to_null
from spokeline.functions.times import minutes_between, parse_time, time_format_number
from spokeline.operators.cleaning import (
    rejection_conditions,
    rejection_reason,
    with_parsed_times,
)
from spokeline.scratch import materialize

MIN_CLEAN_PERCENT = 80


def time_formats(raw: DataFrame) -> DataFrame:
    """Return each distinct timestamp string with its count, matching format and parsed value."""
    time_text = col("time_text")
    return (
        raw.select(explode(array(*schemas.TIME_COLUMNS)).alias("time_text"))
        .dropna()
        .groupBy("time_text")
        .agg(row_count("occurrences"))
        .withColumn("parsed_at", parse_time(time_text))
        .withColumn(
            "format_no", when(isnotnull("parsed_at"), time_format_number(time_text))
        )
        .select("time_text", "occurrences", "format_no", "parsed_at")
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile the nulls, NA tokens, distinct values and lengths of each trip column in one scan."""

    def build_struct_sql(name: str) -> str:
        text, number = (
            ("NULL", name) if name in schemas.COORDINATE_COLUMNS else (name, "NULL")
        )
        return f"struct('{name}' AS column_name, {text} AS text, {number} AS number)"

    value_counts = (
        raw.selectExpr(
            f"inline(array({', '.join(map(build_struct_sql, schemas.TRIP_COLUMNS))}))"
        )
        .groupBy("column_name", "text", "number")
        .agg(row_count("rows"))
    )
    # Zero-count placeholders ensure every column is reported even when the table is empty.
    placeholders = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(schemas.TRIP_COLUMNS))).alias("column_name"),
        lit(0).alias("rows"),
    )
    limits_sql = ", ".join(
        f"'{name}', {limit}" for name, limit in schemas.LENGTH_LIMITS.items()
    )
    length = F.length(na_to_null("text"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            count_rows_where(isnull("text") & isnull("number")).alias("null_rows"),
            count_rows_where(is_na_token("text")).alias("token_rows"),
            (count(length) + count("number")).alias("distinct_values"),
            F.max(length).alias("max_length"),
            count_rows_where(length > expr(f"map({limits_sql})[column_name]")).alias(
                "too_long_rows"
            ),
        )
    )


def profile_lateness(raw: DataFrame) -> DataFrame:
    """Profile late-arriving rows to help choose a streaming watermark.

    Lateness is the time from a row's start to the latest start in earlier files. ``days_late`` is
    the lateness rounded up to days, and ``share_within`` is the cumulative share of rows. Rows with
    an unparseable start time are counted in a separate row where both columns are null.
    """
    start_times = raw.select(
        "source_file", parse_time(col("started_at")).alias("start")
    )
    # Both windows run over small aggregates: one row per file, and one per day of lateness.
    preceding_files = Window.orderBy("source_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_max_start = (
        F.max(F.max("start")).over(preceding_files).alias("latest_before")
    )
    high_watermarks = start_times.groupBy("source_file").agg(previous_max_start)
    days_late = ceil(minutes_between("start", "latest_before") / (24 * 60))
    validity_window = Window.partitionBy(isnull("days_late"))
    cumulative_share = F.sum("trips").over(
        validity_window.orderBy("days_late")
    ) / F.sum("trips").over(validity_window)
    return (
        start_times.join(materialize(high_watermarks, "file-progress"), "source_file")
        .groupBy(
            when(isnotnull("start"), greatest(days_late, lit(0))).alias("days_late")
        )
        .agg(row_count("trips"))
        .withColumn("share_within", when(isnotnull("days_late"), cumulative_share))
    )


def evaluate_quality_gate(
    raw: DataFrame, min_clean_percent: float = MIN_CLEAN_PERCENT
) -> DataFrame:
    """Count violations per source file and pass files that meet ``min_clean_percent``."""
    conditions = rejection_conditions()
    is_known_rider_type = coalesce(col("member_casual").isin(*RIDER_TYPES), lit(False))
    violations = {
        "missing_ride_id": conditions["missing_ride_id"],
        "bad_time": conditions["bad_start_time"] | conditions["bad_end_time"],
        "missing_station": conditions["missing_start_station"]
        | conditions["missing_end_station"],
        "missing_coordinates": any_null(*schemas.COORDINATE_COLUMNS),
        "non_positive_duration": conditions["non_positive_duration"],
        "unknown_rider_type": ~is_known_rider_type,
    }
    counts = (
        with_parsed_times(raw)
        .groupBy("source_file")
        .agg(
            row_count("total_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
            count_if(rejection_reason().isNull()).alias("clean_rows"),
        )
    )
    # Aggregate separately so that the one large shuffle does not carry eight counters per id.
    distinct_ids = raw.groupBy("source_file").agg(
        count_distinct(na_to_null("ride_id")).alias("ids")
    )
    threshold = col("total_rows") * Decimal(str(min_clean_percent))
    return counts.join(distinct_ids, "source_file").select(
        "source_file",
        "total_rows",
        *violations,
        expr("total_rows - missing_ride_id - ids").alias("repeated_ride_id"),
        "clean_rows",
        (col("clean_rows") * 100 >= threshold).alias("passed"),
    )
